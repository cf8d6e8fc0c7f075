WITH g AS (SELECT cc_num, CAST(count(*) AS BIGINT) AS total_transactions, CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count
           FROM card_transactions GROUP BY cc_num),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_transactions DESC) AS INTEGER) AS rank_by_activity FROM g)
SELECT * FROM r ORDER BY total_transactions DESC, cc_num ASC LIMIT 10
