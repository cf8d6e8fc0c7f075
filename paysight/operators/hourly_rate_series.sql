SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hour_of_day, 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate_pct
FROM card_transactions WHERE trans_date_trans_time IS NOT NULL AND is_fraud IS NOT NULL
GROUP BY 1 ORDER BY 1
