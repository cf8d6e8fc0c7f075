WITH k AS (SELECT trans_num, is_fraud, amt, CAST(amt AS DOUBLE) AS a FROM card_transactions
           WHERE amt IS NOT NULL AND amt < 2000 AND is_fraud IS NOT NULL),
q AS (SELECT is_fraud, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.75) AS q3 FROM k GROUP BY is_fraud),
w AS (SELECT q.is_fraud, least(min(q1), min(CASE WHEN a >= q1 - 1.5 * (q3 - q1) THEN a END)) AS lo,
             greatest(max(q3), max(CASE WHEN a <= q3 + 1.5 * (q3 - q1) THEN a END)) AS hi
      FROM k JOIN q USING (is_fraud) GROUP BY q.is_fraud)
SELECT trans_num, is_fraud, amt FROM k JOIN w USING (is_fraud) WHERE a < lo OR a > hi
