WITH o AS (SELECT is_fraud, CAST((abs(lat - merch_lat) + abs(long - merch_long)) * 1000000 AS HUGEINT) AS micro
           FROM card_transactions)
SELECT is_fraud,
       CASE WHEN count(micro) > 0 THEN CAST(CAST(sign(sum(micro)) * ((2 * abs(sum(micro)) + 100 * count(micro)) // (200 * count(micro))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(14,4)) END AS avg_location_diff
FROM o GROUP BY is_fraud
