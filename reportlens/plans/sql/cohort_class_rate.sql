WITH m AS (SELECT DISTINCT cohort, state FROM state_cohorts),
r AS (SELECT state, report_class FROM clean WHERE report_class IN ('Class A', 'Class B'))
SELECT m.cohort, CAST(count(r.state) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE r.report_class = 'Class A') AS BIGINT) AS n_class_a,
       CASE WHEN count(r.state) > 0 THEN CAST(count(*) FILTER (WHERE r.report_class = 'Class A') AS DOUBLE) / count(r.state) * 100 END AS pct_class_a
FROM m LEFT JOIN r ON r.state = m.state
GROUP BY m.cohort
