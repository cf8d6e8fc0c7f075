SELECT trans_num, dob, CAST((year(DATE '2027-01-01') - year(dob) - CASE WHEN month(DATE '2027-01-01') < month(dob) OR (month(DATE '2027-01-01') = month(dob) AND day(DATE '2027-01-01') < day(dob)) THEN 1 ELSE 0 END) AS INTEGER) AS age_years, CASE WHEN (year(DATE '2027-01-01') - year(dob) - CASE WHEN month(DATE '2027-01-01') < month(dob) OR (month(DATE '2027-01-01') = month(dob) AND day(DATE '2027-01-01') < day(dob)) THEN 1 ELSE 0 END) < 25 THEN 'Under 25' WHEN (year(DATE '2027-01-01') - year(dob) - CASE WHEN month(DATE '2027-01-01') < month(dob) OR (month(DATE '2027-01-01') = month(dob) AND day(DATE '2027-01-01') < day(dob)) THEN 1 ELSE 0 END) < 40 THEN '25-39' WHEN (year(DATE '2027-01-01') - year(dob) - CASE WHEN month(DATE '2027-01-01') < month(dob) OR (month(DATE '2027-01-01') = month(dob) AND day(DATE '2027-01-01') < day(dob)) THEN 1 ELSE 0 END) < 60 THEN '40-59' ELSE '60+' END AS age_group,
       CAST(floor(datediff('day', dob, DATE '2027-01-01') / 365) AS INTEGER) AS age_feature
FROM card_transactions
