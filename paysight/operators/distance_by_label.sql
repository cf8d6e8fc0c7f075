WITH x AS (SELECT is_fraud, cos(radians(lat)) * cos(radians(merch_lat)) * cos(radians(merch_long) - radians(long))
                            + sin(radians(lat)) * sin(radians(merch_lat)) AS x
           FROM card_transactions)
SELECT is_fraud, round(avg(3959 * acos(CASE WHEN x > 1 THEN 1 WHEN x < -1 THEN -1 ELSE x END)), 2) AS avg_distance_miles
FROM x GROUP BY is_fraud
