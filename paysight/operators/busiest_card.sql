SELECT cc_num, CAST(count(*) AS BIGINT) AS total_transactions FROM card_transactions
GROUP BY cc_num ORDER BY total_transactions DESC, cc_num ASC LIMIT 1
