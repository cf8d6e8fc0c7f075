WITH v AS (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL)
SELECT trans_num, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
       count(DISTINCT coalesce(CAST(is_fraud AS VARCHAR), 'null')) > 1 AS labels_differ
FROM v GROUP BY trans_num HAVING sum(copies) > 1
