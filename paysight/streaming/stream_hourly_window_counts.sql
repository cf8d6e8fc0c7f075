SELECT CAST(date_trunc('hour', trans_date_trans_time) AS TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM card_transactions WHERE trans_date_trans_time IS NOT NULL GROUP BY 1
