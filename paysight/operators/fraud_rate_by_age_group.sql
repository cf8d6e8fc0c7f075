WITH b AS (SELECT CASE WHEN (year(DATE '2027-01-01') - year(dob) - CASE WHEN month(DATE '2027-01-01') < month(dob) OR (month(DATE '2027-01-01') = month(dob) AND day(DATE '2027-01-01') < day(dob)) THEN 1 ELSE 0 END) < 25 THEN 'Under 25' WHEN (year(DATE '2027-01-01') - year(dob) - CASE WHEN month(DATE '2027-01-01') < month(dob) OR (month(DATE '2027-01-01') = month(dob) AND day(DATE '2027-01-01') < day(dob)) THEN 1 ELSE 0 END) < 40 THEN '25-39' WHEN (year(DATE '2027-01-01') - year(dob) - CASE WHEN month(DATE '2027-01-01') < month(dob) OR (month(DATE '2027-01-01') = month(dob) AND day(DATE '2027-01-01') < day(dob)) THEN 1 ELSE 0 END) < 60 THEN '40-59' ELSE '60+' END AS age_group, is_fraud FROM card_transactions),
g AS (SELECT age_group, count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud_count FROM b GROUP BY age_group)
SELECT age_group, CAST(total AS BIGINT) AS total, CAST(fraud_count AS BIGINT) AS fraud_count, CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS fraud_rate_pct
FROM g ORDER BY fraud_rate_pct DESC, age_group ASC
