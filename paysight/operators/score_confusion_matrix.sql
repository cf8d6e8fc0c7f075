WITH k AS (SELECT * FROM model_scores WHERE label IN (0.0, 1.0) AND prediction IN (0.0, 1.0)),
c AS (SELECT model_name, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM k GROUP BY model_name)
SELECT model_name, 0.0::DOUBLE AS label, 0.0::DOUBLE AS prediction, tn::BIGINT AS n FROM c
UNION ALL SELECT model_name, 0.0, 1.0, fp::BIGINT FROM c
UNION ALL SELECT model_name, 1.0, 0.0, fn::BIGINT FROM c
UNION ALL SELECT model_name, 1.0, 1.0, tp::BIGINT FROM c
