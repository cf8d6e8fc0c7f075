WITH g AS (
  SELECT merchant, count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud_count,
         coalesce(sum(CASE WHEN is_fraud THEN amt END), 0) AS fraud_amount
  FROM card_transactions GROUP BY merchant)
SELECT merchant, CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count, CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(fraud_amount AS DECIMAL(20,2)) AS fraud_amount
FROM g
