WITH times AS (
  SELECT DISTINCT cc_num, trans_date_trans_time AS t FROM card_transactions WHERE trans_date_trans_time IS NOT NULL),
starts AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY cc_num ORDER BY t) > INTERVAL 60 MINUTE, true) AS begins FROM times),
runs AS (
  SELECT cc_num, t, max(CASE WHEN begins THEN t END) OVER (PARTITION BY cc_num ORDER BY t) AS start FROM starts),
firsts AS (
  SELECT r.cc_num, r.start, p.trans_num, min(r.t) AS t
  FROM runs r JOIN card_transactions p ON p.cc_num = r.cc_num AND p.trans_date_trans_time = r.t GROUP BY ALL),
sizes AS (
  SELECT r.cc_num, r.t, r.start, sum(coalesce(n, 0)) OVER (PARTITION BY r.cc_num, r.start ORDER BY r.t) AS burst_size
  FROM runs r LEFT JOIN (SELECT cc_num, t, count(*) AS n FROM firsts GROUP BY ALL) f ON f.cc_num = r.cc_num AND f.t = r.t)
SELECT p.trans_num, p.cc_num, p.trans_date_trans_time, burst_size::BIGINT AS burst_size,
  floor(epoch(s.t - s.start))::BIGINT AS burst_seconds
FROM card_transactions p LEFT JOIN sizes s ON s.cc_num = p.cc_num AND s.t = p.trans_date_trans_time
