SELECT cc_num, CAST(sum(amt) AS DECIMAL(20,2)) AS fraud_amount FROM card_transactions
WHERE is_fraud AND amt IS NOT NULL GROUP BY cc_num ORDER BY fraud_amount DESC, cc_num ASC LIMIT 1
