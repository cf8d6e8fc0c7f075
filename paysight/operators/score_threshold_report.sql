WITH kept AS (
  SELECT model_name, label, score FROM model_scores WHERE label IN (0, 1) AND score BETWEEN 0 AND 1),
counts AS (
  SELECT model_name, k, count(*) FILTER (score > k / 100.0::DOUBLE) AS flagged,
    count(*) FILTER (score > k / 100.0::DOUBLE AND label = 1) AS caught, count(*) FILTER (label = 1) AS positives
  FROM kept, range(100) t(k) GROUP BY ALL)
SELECT model_name, (k / 100.0)::DECIMAL(3, 2) AS threshold, flagged, caught,
  coalesce(caught / nullif(flagged, 0), 0) AS precision, coalesce(caught / nullif(positives, 0), 0) AS recall,
  coalesce(2 * caught / nullif(flagged + positives, 0), 0) AS f1
FROM counts
