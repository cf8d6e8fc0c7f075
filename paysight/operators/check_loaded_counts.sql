SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM card_transactions
