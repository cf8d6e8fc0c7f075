WITH d AS (SELECT DISTINCT category FROM card_transactions WHERE category IS NOT NULL)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_encoded FROM d
UNION ALL
SELECT NULL, -1 WHERE EXISTS (SELECT 1 FROM card_transactions WHERE category IS NULL)
