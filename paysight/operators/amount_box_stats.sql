WITH k AS (SELECT is_fraud, CAST(amt AS DOUBLE) AS a FROM card_transactions
           WHERE amt IS NOT NULL AND amt < 2000 AND is_fraud IS NOT NULL),
q AS (SELECT is_fraud, count(*) AS n, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
             quantile_cont(a, 0.75) AS q3 FROM k GROUP BY is_fraud),
w AS (SELECT q.is_fraud, min(CASE WHEN a >= q1 - 1.5 * (q3 - q1) THEN a END) AS lo,
             max(CASE WHEN a <= q3 + 1.5 * (q3 - q1) THEN a END) AS hi
      FROM k JOIN q USING (is_fraud) GROUP BY q.is_fraud)
SELECT is_fraud, CAST(n AS BIGINT) AS n, q1, median, q3, least(q1, lo) AS whisker_low, greatest(q3, hi) AS whisker_high
FROM q JOIN w USING (is_fraud)
