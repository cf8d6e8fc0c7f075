WITH cards AS (
  SELECT cc_num, bool_or(is_fraud) AS hit, min(trans_date_trans_time) FILTER (is_fraud) AS first_fraud
  FROM card_transactions GROUP BY cc_num)
SELECT merchant, date_trunc('month', trans_date_trans_time)::DATE AS month,
  count(DISTINCT cc_num) AS n_cards, count(DISTINCT cc_num) FILTER (hit) AS n_hit_cards,
  floor((20000 * count(DISTINCT cc_num) FILTER (hit) + count(DISTINCT cc_num)) / (2 * count(DISTINCT cc_num))) / 100 AS hit_pct
FROM card_transactions JOIN cards USING (cc_num)
WHERE merchant IS NOT NULL AND trans_date_trans_time IS NOT NULL
  AND (NOT coalesce(hit, false) OR trans_date_trans_time < first_fraud)
GROUP BY ALL
