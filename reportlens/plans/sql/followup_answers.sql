-- Each follow-up form next to the newest report version that had arrived by then.
WITH forms AS (
  SELECT DISTINCT ON (report_id, received_at) *,
    regexp_replace(year, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t,
    TRY_CAST(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN t ELSE regexp_extract(year, '[0-9]{4}') END AS DOUBLE) AS y,
    CASE WHEN y = floor(y) AND y BETWEEN 1800 AND 2025 THEN CAST(y AS BIGINT) END AS repaired
  FROM report_followups
),
versions AS (
  SELECT DISTINCT ON (report_id, ingested_at) *, _year_r AS repaired FROM raw_repaired
),
answered AS (
  SELECT f.*, v.report_id IS NOT NULL AS told, v.ingested_at,
    v.month AS month_v, v.report_class AS class_v, v.season AS season_v, v.state AS state_v, v.repaired AS year_v
  FROM forms f ASOF LEFT JOIN versions v ON f.report_id = v.report_id AND f.received_at >= v.ingested_at
)
SELECT report_id, received_at, ingested_at AS version_ingested_at,
  list_filter([
    CASE WHEN told AND month_v IS NULL AND month IS NOT NULL THEN 'month' END,
    CASE WHEN told AND class_v IS NULL AND report_class IS NOT NULL THEN 'report_class' END,
    CASE WHEN told AND season_v IS NULL AND season IS NOT NULL THEN 'season' END,
    CASE WHEN told AND state_v IS NULL AND state IS NOT NULL THEN 'state' END,
    CASE WHEN told AND year_v IS NULL AND repaired IS NOT NULL THEN 'year' END], lambda x: x IS NOT NULL) AS filled_fields,
  list_filter([
    CASE WHEN month_v != month THEN 'month' END,
    CASE WHEN class_v != report_class THEN 'report_class' END,
    CASE WHEN season_v != season THEN 'season' END,
    CASE WHEN state_v != state THEN 'state' END,
    CASE WHEN year_v != repaired THEN 'year' END], lambda x: x IS NOT NULL) AS changed_fields
FROM answered
