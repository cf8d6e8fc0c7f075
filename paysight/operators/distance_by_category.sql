WITH d AS (SELECT category, is_fraud, 2 * 3959 * asin(CASE WHEN sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)) > 1 THEN 1 ELSE sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)) END) AS dist FROM card_transactions)
SELECT category, is_fraud, CAST(count(dist) AS BIGINT) AS n, round(avg(dist), 2) AS avg_distance_miles
FROM d GROUP BY category, is_fraud
