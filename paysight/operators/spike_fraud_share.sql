WITH p AS (SELECT *, lag(amt) OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time ASC NULLS LAST, trans_num ASC, amt ASC NULLS LAST, is_fraud ASC NULLS LAST) AS prev_amt FROM card_transactions),
g AS (SELECT count(*) FILTER (WHERE amt > 5 * prev_amt) AS n_spikes, count(*) FILTER (WHERE amt > 5 * prev_amt AND is_fraud) AS fraud_spikes,
             count(*) AS total, count(*) FILTER (WHERE is_fraud) AS fraud_count FROM p)
SELECT CAST(n_spikes AS BIGINT) AS n_spikes, CAST(fraud_spikes AS BIGINT) AS fraud_spikes,
       CASE WHEN n_spikes > 0 THEN CAST((20000 * CAST(fraud_spikes AS HUGEINT) + n_spikes) // (2 * n_spikes) AS DOUBLE) / 100 END AS spike_fraud_rate_pct,
       CAST((20000 * CAST(fraud_count AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 AS overall_fraud_rate_pct
FROM g
