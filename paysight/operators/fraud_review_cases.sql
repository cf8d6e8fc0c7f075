WITH flagged AS (
  SELECT trans_num, max(CASE WHEN score BETWEEN 0 AND 1 THEN score END) AS score
  FROM model_scores WHERE model_name = 'forest_v3' GROUP BY trans_num HAVING bool_or(prediction = 1)),
payments AS (
  SELECT cc_num, trans_num, score, min(trans_date_trans_time) AS time, max(amt) AS amt
  FROM card_transactions JOIN flagged USING (trans_num) GROUP BY ALL)
SELECT cc_num, count(*) AS n_payments, coalesce(sum(amt), 0)::DECIMAL(20,2) AS amount_at_risk,
  list({'trans_num': trans_num, 'score': score, 'time': time, 'amt': amt} ORDER BY score DESC NULLS LAST, trans_num) AS payments
FROM payments GROUP BY cc_num
