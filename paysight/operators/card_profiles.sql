WITH p AS (SELECT *, lag(amt) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time ASC NULLS LAST, trans_num ASC, amt ASC NULLS LAST, is_fraud ASC NULLS LAST) AS prev_amt FROM card_transactions)
SELECT cc_num, CAST(count(*) AS BIGINT) AS n_payments, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
       CAST(sum(amt) AS DECIMAL(20,2)) AS total_amount, min(trans_date_trans_time) AS first_payment,
       max(trans_date_trans_time) AS last_payment, CAST(count(*) FILTER (WHERE amt > 5 * prev_amt) AS BIGINT) AS n_spikes
FROM p GROUP BY cc_num
