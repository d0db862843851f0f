WITH c AS (SELECT year, count(*) AS n FROM dated GROUP BY year),
p AS (SELECT year, n FROM c ORDER BY n DESC, year LIMIT 1),
e AS (
  SELECT CAST(count(*) FILTER (WHERE year < 1995) AS DOUBLE) AS n_before_1995,
         CAST(count(*) FILTER (WHERE year >= 1995 AND year < 2010) AS DOUBLE) AS n_1995_2009,
         CAST(count(*) FILTER (WHERE year >= 2010) AS DOUBLE) AS n_from_2010,
         CAST((SELECT year FROM p) AS DOUBLE) AS peak_year, CAST((SELECT n FROM p) AS DOUBLE) AS peak_count
  FROM dated
),
m AS (SELECT DISTINCT cohort, state FROM state_cohorts),
r AS (SELECT state, report_class FROM clean WHERE report_class IN ('Class A', 'Class B')),
k AS (
  SELECT m.cohort, count(r.state) AS n_rows, count(*) FILTER (WHERE r.report_class = 'Class A') AS n_a
  FROM m LEFT JOIN r ON r.state = m.state GROUP BY m.cohort
),
s AS (SELECT count(*) FILTER (WHERE season IN ('Summer', 'Fall')) AS n_sf, count(*) AS n_total FROM clean WHERE season IS NOT NULL)
SELECT unnest([{'metric': 'n_before_1995', 'value': n_before_1995}, {'metric': 'n_1995_2009', 'value': n_1995_2009}, {'metric': 'n_from_2010', 'value': n_from_2010}, {'metric': 'peak_year', 'value': peak_year}, {'metric': 'peak_count', 'value': peak_count}], recursive := true) FROM e
UNION ALL SELECT cohort || '_n_rows', CAST(n_rows AS DOUBLE) FROM k
UNION ALL SELECT cohort || '_n_class_a', CAST(n_a AS DOUBLE) FROM k
UNION ALL SELECT cohort || '_pct_class_a', CASE WHEN n_rows > 0 THEN CAST(n_a AS DOUBLE) / n_rows * 100 END FROM k
UNION ALL SELECT 'n_summer_fall', CAST(n_sf AS DOUBLE) FROM s
UNION ALL SELECT 'n_other', CAST(n_total - n_sf AS DOUBLE) FROM s
UNION ALL SELECT 'n_total', CAST(n_total AS DOUBLE) FROM s
UNION ALL SELECT 'pct_summer_fall', CASE WHEN n_total > 0 THEN CAST(n_sf AS DOUBLE) / n_total * 100 END FROM s
UNION ALL SELECT 'pct_other', CASE WHEN n_total > 0 THEN CAST(n_total - n_sf AS DOUBLE) / n_total * 100 END FROM s
