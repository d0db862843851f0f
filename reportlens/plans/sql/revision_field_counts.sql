-- Per tracked field: versions that changed it and reports with such a change, zero when none.
WITH v AS (
  SELECT DISTINCT ON (report_id, ingested_at)
         report_id, ingested_at, report_type, report_class, year, season, month, state, observed
  FROM sighting_reports
),
p AS (
  SELECT report_id,
         row_number() OVER w AS version,
         lag(report_type) OVER w IS DISTINCT FROM report_type AS report_type,
         lag(report_class) OVER w IS DISTINCT FROM report_class AS report_class,
         lag(year) OVER w IS DISTINCT FROM year AS year,
         lag(season) OVER w IS DISTINCT FROM season AS season,
         lag(month) OVER w IS DISTINCT FROM month AS month,
         lag(state) OVER w IS DISTINCT FROM state AS state,
         lag(observed) OVER w IS DISTINCT FROM observed AS observed
  FROM v
  WINDOW w AS (PARTITION BY report_id ORDER BY ingested_at)
),
changes AS (
  UNPIVOT (SELECT * FROM p WHERE version > 1)
  ON report_type, report_class, year, season, month, state, observed INTO NAME field VALUE changed
),
fields AS (
  SELECT * FROM (VALUES (1, 'report_type'), (2, 'report_class'), (3, 'year'), (4, 'season'),
                        (5, 'month'), (6, 'state'), (7, 'observed')) AS t(position, field)
)
SELECT CAST(f.position AS INT) AS position, f.field,
       CAST(count(c.report_id) AS BIGINT) AS n_versions_changed,
       CAST(count(DISTINCT c.report_id) AS BIGINT) AS n_reports
FROM fields f LEFT JOIN changes c ON c.field = f.field AND c.changed
GROUP BY f.position, f.field
