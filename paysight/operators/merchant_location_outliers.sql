WITH l AS (SELECT cc_num, trans_num, trans_date_trans_time, amt, is_fraud,
                  CAST(merch_lat AS DOUBLE) AS lat2, CAST(merch_long AS DOUBLE) AS lon2
           FROM card_transactions WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL),
c AS (SELECT cc_num, avg(lat2) AS clat, avg(lon2) AS clon FROM l GROUP BY cc_num),
h AS (SELECT l.*, sqrt(pow(sin((radians(lat2) - radians(clat)) / 2), 2)
                   + cos(radians(clat)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(clon)) / 2), 2)) AS root
      FROM l JOIN c USING (cc_num)),
d AS (SELECT *, 2 * 3959 * asin(CASE WHEN root > 1 THEN 1 ELSE root END) AS distance_miles FROM h),
s AS (SELECT cc_num, avg(distance_miles) AS card_spread_miles, stddev_pop(distance_miles) AS deviation FROM d GROUP BY cc_num)
SELECT cc_num, trans_num, trans_date_trans_time, amt, is_fraud, distance_miles, card_spread_miles
FROM d JOIN s USING (cc_num)
WHERE distance_miles > card_spread_miles + 2.0 * deviation AND distance_miles > 50.0
