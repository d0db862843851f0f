-- One profile row per state of clean reports.
WITH s AS (
  SELECT state, count(*) AS n_reports, count(year) AS n_dated, min(year) AS min_year, max(year) AS max_year,
         CAST(count(*) FILTER (WHERE report_class = 'Class A') AS BIGINT) AS n_class_a, count(report_class) AS n_class,
         min(submitted_ts) AS first_submitted, max(submitted_ts) AS last_submitted
  FROM clean WHERE state IS NOT NULL GROUP BY state
)
SELECT state, n_reports, n_dated, min_year, max_year, n_class_a,
       CASE WHEN n_class > 0 THEN
         CAST(((n_class_a * 1000) // n_class
               + CASE WHEN 2 * ((n_class_a * 1000) % n_class) > n_class THEN 1
                      WHEN 2 * ((n_class_a * 1000) % n_class) = n_class AND ((n_class_a * 1000) // n_class) % 2 = 1 THEN 1
                      ELSE 0 END) AS DOUBLE) / 10.0
       END AS pct_class_a,
       first_submitted, last_submitted
FROM s
