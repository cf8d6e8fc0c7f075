WITH g AS (SELECT category, count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud_count FROM card_transactions GROUP BY category)
SELECT category, CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count, CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS fraud_rate_pct
FROM g ORDER BY fraud_rate_pct DESC, category ASC NULLS LAST
