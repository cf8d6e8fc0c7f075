SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
FROM card_transactions GROUP BY 1 ORDER BY 1 NULLS LAST
