WITH a AS (SELECT CAST(amt AS DOUBLE) AS a, is_fraud FROM card_transactions),
k AS (SELECT *, floor(log2(a)) AS k0 FROM a WHERE a >= 1),
e AS (SELECT a, is_fraud,
             CASE WHEN pow(2.0, k0) > a THEN k0 - 1 WHEN pow(2.0, k0 + 1) <= a THEN k0 + 1 ELSE k0 END AS k FROM k),
b AS (SELECT CAST(pow(2.0, k) AS DECIMAL(12,2)) AS band_low, CAST(pow(2.0, k + 1) AS DECIMAL(12,2)) AS band_high, is_fraud FROM e
      UNION ALL SELECT CAST(0 AS DECIMAL(12,2)), CAST(1 AS DECIMAL(12,2)), is_fraud FROM a WHERE a >= 0 AND a < 1
      UNION ALL SELECT CAST(NULL AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2)), is_fraud FROM a WHERE a < 0
      UNION ALL SELECT CAST(NULL AS DECIMAL(12,2)), CAST(NULL AS DECIMAL(12,2)), is_fraud FROM a WHERE a IS NULL),
g AS (SELECT band_low, band_high, count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud_count FROM b
      GROUP BY band_low, band_high)
SELECT band_low, band_high, CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count,
       CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS fraud_rate_pct
FROM g ORDER BY band_high ASC NULLS LAST, band_low ASC NULLS FIRST
