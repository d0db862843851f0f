-- Linear and rank correlation of report figures with bear numbers.
WITH newest AS (
  SELECT * FROM raw_repaired
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) = 1
),
counts AS (
  SELECT state, count(*) AS n, count(*) FILTER (WHERE report_class = 'Class A') AS a,
    count(*) FILTER (WHERE report_class = 'Class B') AS b
  FROM newest WHERE report_type = 'Report' AND coalesce(_year_r, 0) < 2020 GROUP BY state
),
states AS (
  SELECT bear_population AS bears, area_km2 AS area, coalesce(n, 0) AS n, a, b
  FROM state_bears LEFT JOIN counts USING (state) WHERE bear_population IS NOT NULL AND area_km2 > 0
),
pairs AS (
  SELECT 'reports' AS measure, CAST(n AS DOUBLE) AS x, CAST(bears AS DOUBLE) AS y FROM states
  UNION ALL SELECT 'report_density', n / area, bears / area FROM states
  UNION ALL SELECT 'class_a_share', a / (a + b), bears FROM states WHERE a + b > 0
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS rx,
    rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS ry
  FROM pairs
)
SELECT measure, count(x) AS n_states, corr(x, y) AS pearson, corr(rx, ry) AS spearman
FROM (VALUES ('reports'), ('report_density'), ('class_a_share')) AS m(measure) LEFT JOIN ranked USING (measure)
GROUP BY measure
