WITH k AS (SELECT model_name, score + 0.0 AS s, label = 1.0 AS pos FROM model_scores
           WHERE label IN (0.0, 1.0) AND score IS NOT NULL),
h AS (SELECT model_name, s, count(*) AS cnt, count(*) FILTER (WHERE pos) AS p FROM k GROUP BY model_name, s),
rk AS (SELECT *, coalesce(sum(cnt) OVER (PARTITION BY model_name ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM h),
n AS (SELECT model_name, sum(p) AS n_pos, sum(cnt) - sum(p) AS n_neg,
             sum(p * (2 * before + cnt + 1)) AS twice_rank_sum FROM rk GROUP BY model_name),
a AS (SELECT model_name, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
             CASE WHEN n_pos > 0 AND n_neg > 0
                  THEN CAST(twice_rank_sum - n_pos * (n_pos + 1) AS DOUBLE) / (2.0 * n_pos * n_neg) END AS roc_auc
      FROM n)
SELECT * FROM a
