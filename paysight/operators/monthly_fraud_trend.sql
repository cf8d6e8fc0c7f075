WITH g AS (SELECT CAST(date_trunc('month', trans_date_trans_time) AS DATE) AS month, count(*) AS total,
                  count(*) FILTER (WHERE is_fraud) AS fraud_count, coalesce(sum(amt), 0) AS total_amount,
                  coalesce(sum(CASE WHEN is_fraud THEN amt END), 0) AS fraud_amount
           FROM card_transactions WHERE trans_date_trans_time IS NOT NULL GROUP BY 1)
SELECT month, CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count, CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(total_amount AS DECIMAL(20,2)) AS total_amount, CAST(fraud_amount AS DECIMAL(20,2)) AS fraud_amount
FROM g ORDER BY month
