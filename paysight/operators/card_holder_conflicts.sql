WITH u AS (
  UNPIVOT (SELECT cc_num, first, last, gender, street, city, state, zip, CAST(lat AS VARCHAR) AS lat,
                  CAST(long AS VARCHAR) AS long, CAST(city_pop AS VARCHAR) AS city_pop, job, CAST(dob AS VARCHAR) AS dob
           FROM card_transactions)
  ON first, last, gender, street, city, state, zip, lat, long, city_pop, job, dob
  INTO NAME attribute VALUE value)
SELECT cc_num, attribute, CAST(count(DISTINCT value) AS BIGINT) AS n_values
FROM u WHERE value IS NOT NULL GROUP BY cc_num, attribute HAVING count(DISTINCT value) > 1
