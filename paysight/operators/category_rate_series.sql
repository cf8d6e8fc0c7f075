SELECT category, 100.0 * count(*) FILTER (WHERE is_fraud) / count(*) AS fraud_rate_pct
FROM card_transactions WHERE category IS NOT NULL AND is_fraud IS NOT NULL
GROUP BY 1 ORDER BY fraud_rate_pct DESC, category ASC
