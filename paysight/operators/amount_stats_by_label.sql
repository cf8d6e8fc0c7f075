SELECT is_fraud, CASE WHEN count(amt) > 0 THEN CAST(CAST(sign(CAST(sum(amt) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(amt) * 100 AS HUGEINT)) + count(amt)) // (2 * count(amt))) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) END AS avg_amount, min(amt) AS min_amount, max(amt) AS max_amount
FROM card_transactions GROUP BY is_fraud
