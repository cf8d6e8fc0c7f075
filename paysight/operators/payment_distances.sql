WITH x AS (SELECT *, cos(radians(lat)) * cos(radians(merch_lat)) * cos(radians(merch_long) - radians(long))
                     + sin(radians(lat)) * sin(radians(merch_lat)) AS x
           FROM card_transactions)
SELECT trans_num, CAST(abs(lat - merch_lat) + abs(long - merch_long) AS DECIMAL(11,6)) AS location_diff,
       3959 * acos(CASE WHEN x > 1 THEN 1 WHEN x < -1 THEN -1 ELSE x END) AS cosine_miles,
       2 * 3959 * asin(CASE WHEN sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)) > 1 THEN 1 ELSE sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)) END) AS haversine_miles
FROM x
