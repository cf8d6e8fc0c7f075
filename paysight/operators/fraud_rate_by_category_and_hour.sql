WITH g AS (SELECT category, CAST(hour(trans_date_trans_time) AS INTEGER) AS hour_of_day, count(*) AS total,
                  count(*) FILTER (WHERE is_fraud) AS fraud_count FROM card_transactions GROUP BY 1, 2)
SELECT category, hour_of_day, CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count,
       CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS fraud_rate_pct
FROM g
