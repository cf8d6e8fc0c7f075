SELECT c.cc_num,
  (SELECT t.first FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.first IS NOT NULL GROUP BY t.first ORDER BY count(*) DESC, t.first LIMIT 1) AS first,
  (SELECT t.last FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.last IS NOT NULL GROUP BY t.last ORDER BY count(*) DESC, t.last LIMIT 1) AS last,
  (SELECT t.gender FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.gender IS NOT NULL GROUP BY t.gender ORDER BY count(*) DESC, t.gender LIMIT 1) AS gender,
  (SELECT t.street FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.street IS NOT NULL GROUP BY t.street ORDER BY count(*) DESC, t.street LIMIT 1) AS street,
  (SELECT t.city FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.city IS NOT NULL GROUP BY t.city ORDER BY count(*) DESC, t.city LIMIT 1) AS city,
  (SELECT t.state FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.state IS NOT NULL GROUP BY t.state ORDER BY count(*) DESC, t.state LIMIT 1) AS state,
  (SELECT t.zip FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.zip IS NOT NULL GROUP BY t.zip ORDER BY count(*) DESC, t.zip LIMIT 1) AS zip,
  (SELECT t.lat FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.lat IS NOT NULL AND t.long IS NOT NULL GROUP BY t.lat, t.long ORDER BY count(*) DESC, t.lat, t.long LIMIT 1) AS lat,
  (SELECT t.long FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.lat IS NOT NULL AND t.long IS NOT NULL GROUP BY t.lat, t.long ORDER BY count(*) DESC, t.lat, t.long LIMIT 1) AS long,
  (SELECT t.city_pop FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.city_pop IS NOT NULL GROUP BY t.city_pop ORDER BY count(*) DESC, t.city_pop LIMIT 1) AS city_pop,
  (SELECT t.job FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.job IS NOT NULL GROUP BY t.job ORDER BY count(*) DESC, t.job LIMIT 1) AS job,
  (SELECT t.dob FROM card_transactions t WHERE t.cc_num = c.cc_num AND t.dob IS NOT NULL GROUP BY t.dob ORDER BY count(*) DESC, t.dob LIMIT 1) AS dob
FROM (SELECT DISTINCT cc_num FROM card_transactions) c
