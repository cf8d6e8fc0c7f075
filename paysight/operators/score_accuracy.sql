SELECT model_name, CAST(count(*) AS BIGINT) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM model_scores WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model_name
