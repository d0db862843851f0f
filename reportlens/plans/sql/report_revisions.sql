-- Versions after the first of every report, with the previous arrival and a changed flag per tracked field.
WITH v AS (
  SELECT DISTINCT ON (report_id, ingested_at)
         report_id, ingested_at, report_type, report_class, year, season, month, state, observed
  FROM sighting_reports
),
p AS (
  SELECT v.*,
         row_number() OVER w AS version,
         lag(ingested_at) OVER w AS previous_ingested_at,
         lag(report_type) OVER w AS p_report_type,
         lag(report_class) OVER w AS p_report_class,
         lag(year) OVER w AS p_year,
         lag(season) OVER w AS p_season,
         lag(month) OVER w AS p_month,
         lag(state) OVER w AS p_state,
         lag(observed) OVER w AS p_observed
  FROM v
  WINDOW w AS (PARTITION BY report_id ORDER BY ingested_at)
),
f AS (
  SELECT report_id, CAST(version AS BIGINT) AS version, previous_ingested_at, ingested_at,
         p_report_type IS DISTINCT FROM report_type AS report_type_changed,
         p_report_class IS DISTINCT FROM report_class AS report_class_changed,
         p_year IS DISTINCT FROM year AS year_changed,
         p_season IS DISTINCT FROM season AS season_changed,
         p_month IS DISTINCT FROM month AS month_changed,
         p_state IS DISTINCT FROM state AS state_changed,
         p_observed IS DISTINCT FROM observed AS observed_changed
  FROM p WHERE version > 1
)
SELECT *, CAST(report_type_changed AS INT) + CAST(report_class_changed AS INT) + CAST(year_changed AS INT)
          + CAST(season_changed AS INT) + CAST(month_changed AS INT) + CAST(state_changed AS INT)
          + CAST(observed_changed AS INT) AS n_fields_changed
FROM f
