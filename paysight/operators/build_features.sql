WITH d AS (SELECT DISTINCT category FROM card_transactions WHERE category IS NOT NULL),
codes AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code FROM d),
h AS (SELECT t.*, sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
                       + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)) AS root
      FROM card_transactions t)
SELECT trans_num,
       CAST(hour(trans_date_trans_time) AS INTEGER) AS hour_of_day,
       CAST(floor(datediff('day', dob, DATE '2027-01-01') / 365) AS INTEGER) AS age,
       2 * 3959 * asin(CASE WHEN root > 1 THEN 1 ELSE root END) AS distance_miles,
       coalesce(codes.code, -1) AS category_encoded,
       CASE WHEN gender = 'M' THEN 0 WHEN gender = 'F' THEN 1 END AS gender_encoded,
       CAST(amt AS DOUBLE) AS amt,
       city_pop,
       CAST(CASE WHEN is_fraud THEN 1.0 WHEN NOT is_fraud THEN 0.0 END AS DOUBLE) AS label
FROM h LEFT JOIN codes USING (category)
