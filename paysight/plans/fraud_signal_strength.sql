WITH codes AS (SELECT category, row_number() OVER (ORDER BY category) - 1 AS code FROM (SELECT DISTINCT category FROM card_transactions WHERE category IS NOT NULL)),
rows AS (
  SELECT t.*, sqrt(pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
      + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2)) AS root,
    coalesce(code, -1) AS code,
    coalesce(amt > 5 * lag(amt) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time ASC NULLS LAST, trans_num, amt ASC NULLS LAST, is_fraud ASC NULLS LAST), false) AS spike
  FROM card_transactions t LEFT JOIN codes USING (category)),
signals AS (
  SELECT is_fraud, unnest([
    {'signal': 'hour_of_day', 'value': hour(trans_date_trans_time)::DOUBLE, 'tenths': false},
    {'signal': 'age', 'value': floor(datediff('day', dob, DATE '2027-01-01') / 365)::DOUBLE, 'tenths': true},
    {'signal': 'distance_miles', 'value': 2 * 3959 * asin(CASE WHEN root > 1 THEN 1 ELSE root END), 'tenths': true},
    {'signal': 'category_encoded', 'value': code::DOUBLE, 'tenths': false},
    {'signal': 'gender_encoded', 'value': CASE gender WHEN 'M' THEN 0.0::DOUBLE WHEN 'F' THEN 1.0 END, 'tenths': false},
    {'signal': 'amt', 'value': amt::DOUBLE, 'tenths': true},
    {'signal': 'city_pop', 'value': city_pop::DOUBLE, 'tenths': true},
    {'signal': 'is_spike', 'value': spike::INT::DOUBLE, 'tenths': false}], recursive := true) FROM rows),
kept AS (
  SELECT signal, is_fraud, count(*) OVER (PARTITION BY signal) AS n,
    CASE WHEN tenths THEN floor(10 * (rank() OVER (PARTITION BY signal ORDER BY value) - 1) / count(*) OVER (PARTITION BY signal)) ELSE value END AS grp
  FROM signals WHERE value IS NOT NULL AND is_fraud IS NOT NULL),
cells AS (
  SELECT g.signal, g.n, c.observed, g.size * l.size / g.n AS expected
  FROM (SELECT signal, n, grp, count(*) AS size FROM kept GROUP BY ALL) g
  JOIN (SELECT signal, is_fraud, count(*) AS size FROM kept GROUP BY ALL) l USING (signal)
  CROSS JOIN LATERAL (SELECT count(*) AS observed FROM kept k WHERE k.signal = g.signal AND k.grp = g.grp AND k.is_fraud = l.is_fraud) c)
SELECT signal, n AS n_payments, sqrt(sum(pow(observed - expected, 2) / expected) / n) AS strength
FROM cells GROUP BY signal, n ORDER BY strength DESC, signal
