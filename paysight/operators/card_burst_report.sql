WITH t AS (SELECT cc_num, trans_date_trans_time AS ts, trans_num, amt, is_fraud,
                  epoch(trans_date_trans_time) AS secs
           FROM card_transactions WHERE trans_date_trans_time IS NOT NULL),
p AS (SELECT *, lag(secs) OVER (PARTITION BY cc_num ORDER BY ts ASC, trans_num ASC, amt ASC NULLS LAST,
                                is_fraud ASC NULLS LAST) AS prev FROM t),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR secs - prev > 600 THEN 1 ELSE 0 END)
                OVER (PARTITION BY cc_num ORDER BY ts ASC, trans_num ASC, amt ASC NULLS LAST, is_fraud ASC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM p)
SELECT cc_num, min(ts) AS burst_start, max(ts) AS burst_end, CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count, CAST(sum(amt) AS DECIMAL(20,2)) AS total_amount
FROM s GROUP BY cc_num, run HAVING count(*) >= 3
