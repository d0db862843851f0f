-- State class shares after folding spellings that differ only by case or surrounding white space,
-- named by the most frequent spelling (smallest on ties), next to that spelling's exact-label figures.
WITH rows_ AS (
  SELECT state, lower(regexp_replace(state, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS folded, report_class
  FROM clean WHERE state IS NOT NULL
),
spellings AS (SELECT folded, state, count(*) AS n_rows FROM rows_ GROUP BY folded, state),
names AS (
  SELECT folded, state, n_spellings FROM (
    SELECT folded, state, count(*) OVER (PARTITION BY folded) AS n_spellings,
           row_number() OVER (PARTITION BY folded ORDER BY n_rows DESC, state) AS rk
    FROM spellings) WHERE rk = 1
),
folded AS (
  SELECT folded,
         CAST(count(*) FILTER (WHERE report_class = 'Class A') AS BIGINT) AS class_a,
         CAST(count(*) FILTER (WHERE report_class = 'Class B') AS BIGINT) AS class_b,
         CAST(count(*) FILTER (WHERE report_class = 'Class C') AS BIGINT) AS class_c,
         CAST(count(*) AS BIGINT) AS total
  FROM rows_ WHERE report_class IS NOT NULL GROUP BY folded
),
exact AS (
  SELECT state, CAST(count(*) FILTER (WHERE report_class = 'Class A') AS BIGINT) AS class_a, CAST(count(*) AS BIGINT) AS total
  FROM rows_ WHERE report_class IS NOT NULL GROUP BY state
)
SELECT n.state, n.n_spellings, f.class_a, f.class_b, f.class_c, f.total,
       CAST(((f.class_a * 1000) // f.total
             + CASE WHEN 2 * ((f.class_a * 1000) % f.total) > f.total THEN 1
                    WHEN 2 * ((f.class_a * 1000) % f.total) = f.total AND ((f.class_a * 1000) // f.total) % 2 = 1 THEN 1
                    ELSE 0 END) AS DOUBLE) / 10.0 AS pct_class_a,
       CAST(coalesce(e.total, 0) AS BIGINT) AS exact_total,
       CASE WHEN e.total > 0 THEN
         CAST(((e.class_a * 1000) // e.total
               + CASE WHEN 2 * ((e.class_a * 1000) % e.total) > e.total THEN 1
                      WHEN 2 * ((e.class_a * 1000) % e.total) = e.total AND ((e.class_a * 1000) // e.total) % 2 = 1 THEN 1
                      ELSE 0 END) AS DOUBLE) / 10.0
       END AS exact_pct_class_a
FROM folded f JOIN names n ON n.folded = f.folded
LEFT JOIN exact e ON e.state = n.state
