WITH h AS (SELECT is_fraud, sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
                   + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)) AS root
           FROM card_transactions),
d AS (SELECT is_fraud, 2 * 3959 * asin(CASE WHEN root > 1 THEN 1 ELSE root END) AS dist FROM h),
g AS (SELECT CAST(floor(dist / 10) * 10 AS INTEGER) AS band_start, count(*) AS total,
             count(*) FILTER (WHERE is_fraud) AS fraud_count
      FROM d GROUP BY 1)
SELECT band_start, CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count,
       CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS fraud_rate_pct
FROM g ORDER BY band_start NULLS LAST
