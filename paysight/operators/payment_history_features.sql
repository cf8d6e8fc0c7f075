WITH known AS (SELECT DISTINCT * FROM card_transactions WHERE trans_date_trans_time IS NOT NULL),
cards AS (
  SELECT p.cc_num, p.t, count(k.cc_num) AS n, sum(k.amt)::DOUBLE / nullif(count(k.amt), 0) AS mean
  FROM (SELECT DISTINCT cc_num, trans_date_trans_time AS t FROM card_transactions WHERE trans_date_trans_time IS NOT NULL) p
  LEFT JOIN known k ON k.cc_num = p.cc_num AND k.trans_date_trans_time >= p.t - INTERVAL 30 DAY AND k.trans_date_trans_time < p.t
  GROUP BY ALL),
merchants AS (
  SELECT p.merchant, p.t, count(k.merchant) AS n, avg(k.is_fraud::INT) AS share
  FROM (SELECT DISTINCT merchant, trans_date_trans_time AS t FROM card_transactions
        WHERE trans_date_trans_time IS NOT NULL AND merchant IS NOT NULL) p
  LEFT JOIN known k ON k.merchant = p.merchant AND k.is_fraud IS NOT NULL
    AND k.trans_date_trans_time >= p.t - INTERVAL 37 DAY AND k.trans_date_trans_time < p.t - INTERVAL 7 DAY
  GROUP BY ALL)
SELECT trans_num, x.cc_num, trans_date_trans_time, c.n AS card_payments, c.mean AS card_mean_amt,
  m.n AS merchant_payments, m.share AS merchant_fraud_share
FROM card_transactions x
LEFT JOIN cards c ON c.cc_num = x.cc_num AND c.t = trans_date_trans_time
LEFT JOIN merchants m ON m.merchant = x.merchant AND m.t = trans_date_trans_time
