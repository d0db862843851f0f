-- Class A and B shares within each of the ten most-reported states, class C excluded.
WITH top AS (
  SELECT state, count(*) AS n FROM clean WHERE state IS NOT NULL
  GROUP BY state ORDER BY n DESC, state ASC LIMIT 10
),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, state) AS INTEGER) AS state_rank, state FROM top),
ab AS (
  SELECT state, count(*) FILTER (WHERE report_class = 'Class A') AS a, count(*) FILTER (WHERE report_class = 'Class B') AS b
  FROM clean WHERE report_class IN ('Class A', 'Class B') GROUP BY state
)
SELECT r.state_rank, r.state,
       CASE WHEN a + b > 0 THEN CAST(a AS DOUBLE) / CAST(a + b AS DOUBLE) * 100 END AS pct_class_a,
       CASE WHEN a + b > 0 THEN CAST(b AS DOUBLE) / CAST(a + b AS DOUBLE) * 100 END AS pct_class_b
FROM ranked r LEFT JOIN ab USING (state)
