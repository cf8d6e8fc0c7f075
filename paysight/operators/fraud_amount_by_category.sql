WITH g AS (SELECT category, count(*) FILTER (WHERE is_fraud) AS fraud_count,
                  coalesce(sum(CASE WHEN is_fraud THEN amt END), 0) AS fraud_amount
           FROM card_transactions GROUP BY category),
c AS (SELECT *, CAST(fraud_amount * 100 AS HUGEINT) AS part, CAST(sum(fraud_amount) OVER () * 100 AS HUGEINT) AS whole FROM g)
SELECT category, CAST(fraud_count AS BIGINT) AS fraud_count, CAST(fraud_amount AS DECIMAL(20,2)) AS fraud_amount,
       CASE WHEN whole <> 0 THEN CAST(sign(part * 10000) * sign(whole) * ((2 * abs(part * 10000) + abs(whole)) // (2 * abs(whole))) AS DOUBLE) / 100 END AS share_pct
FROM c ORDER BY fraud_amount DESC, category ASC NULLS LAST
