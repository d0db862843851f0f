-- Ten most-reported states: class counts, total of known classes, class A percent.
WITH top AS (
  SELECT state, count(*) AS n FROM clean WHERE state IS NOT NULL
  GROUP BY state ORDER BY n DESC, state ASC LIMIT 10
),
share AS (
  SELECT c.state,
         CAST(count(*) FILTER (WHERE report_class = 'Class A') AS BIGINT) AS class_a,
         CAST(count(*) FILTER (WHERE report_class = 'Class B') AS BIGINT) AS class_b,
         CAST(count(*) FILTER (WHERE report_class = 'Class C') AS BIGINT) AS class_c,
         CAST(count(*) AS BIGINT) AS total
  FROM clean c JOIN top USING (state)
  WHERE report_class IS NOT NULL
  GROUP BY c.state
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, state ASC) AS INTEGER) AS rank,
       state, class_a, class_b, class_c, total,
       CASE WHEN total > 0 THEN
         CAST(((class_a * 1000) // total
               + CASE WHEN 2 * ((class_a * 1000) % total) > total THEN 1
                      WHEN 2 * ((class_a * 1000) % total) = total AND ((class_a * 1000) // total) % 2 = 1 THEN 1
                      ELSE 0 END) AS DOUBLE) / 10.0
       END AS pct_class_a
FROM share
