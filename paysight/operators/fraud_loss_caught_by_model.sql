WITH flags AS (
  SELECT model_name, trans_num, bool_or(prediction = 1) AS flagged
  FROM model_scores WHERE prediction IS NOT NULL GROUP BY ALL),
payments AS (
  SELECT trans_num, coalesce(bool_or(is_fraud), false) AS fraud, coalesce(max(amt), 0) AS amount
  FROM card_transactions GROUP BY trans_num),
sums AS (
  SELECT model_name, count(*) AS n_payments, coalesce(sum(amount) FILTER (fraud), 0) AS fraud_amount,
    coalesce(sum(amount) FILTER (fraud AND flagged), 0) AS caught_amount, count(*) FILTER (flagged AND NOT fraud) AS false_alarms
  FROM flags JOIN payments USING (trans_num) GROUP BY model_name)
SELECT model_name, n_payments, fraud_amount, caught_amount,
  CASE WHEN fraud_amount <> 0 THEN round(100 * caught_amount::DOUBLE / fraud_amount::DOUBLE, 2) END AS caught_pct, false_alarms
FROM sums
