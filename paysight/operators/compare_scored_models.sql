WITH k AS (SELECT * FROM model_scores WHERE label IN (0.0, 1.0) AND prediction IN (0.0, 1.0)),
c AS (SELECT model_name, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM k GROUP BY model_name),
m AS (SELECT model_name,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
        tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS total,
        CASE WHEN tn + fp + fn + tp = 0 THEN 0.0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS acc FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m),
r AS (
  SELECT model_name, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
  UNION ALL SELECT model_name, '1', p1, r1, f1, s1 FROM f
  UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, total FROM f
  UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
  UNION ALL SELECT model_name, 'weighted avg',
    CASE WHEN total = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / total END,
    CASE WHEN total = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / total END,
    CASE WHEN total = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / total END, total FROM f),
sk AS (SELECT model_name, score + 0.0 AS s, label = 1.0 AS pos FROM model_scores
           WHERE label IN (0.0, 1.0) AND score IS NOT NULL),
h AS (SELECT model_name, s, count(*) AS cnt, count(*) FILTER (WHERE pos) AS p FROM sk GROUP BY model_name, s),
rk AS (SELECT *, coalesce(sum(cnt) OVER (PARTITION BY model_name ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM h),
n AS (SELECT model_name, sum(p) AS n_pos, sum(cnt) - sum(p) AS n_neg,
             sum(p * (2 * before + cnt + 1)) AS twice_rank_sum FROM rk GROUP BY model_name),
a AS (SELECT model_name, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
             CASE WHEN n_pos > 0 AND n_neg > 0
                  THEN CAST(twice_rank_sum - n_pos * (n_pos + 1) AS DOUBLE) / (2.0 * n_pos * n_neg) END AS roc_auc
      FROM n)
SELECT r.model_name, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1, roc_auc
FROM r JOIN a USING (model_name) WHERE class = '1'
ORDER BY roc_auc DESC NULLS LAST, model_name
