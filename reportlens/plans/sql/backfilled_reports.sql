-- Newest versions, completed from earlier versions and follow-up forms.
WITH forms AS (
  SELECT *, regexp_replace(year, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t,
    TRY_CAST(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN t ELSE regexp_extract(year, '[0-9]{4}') END AS DOUBLE) AS y
  FROM report_followups
),
records AS (
  SELECT report_id, ingested_at AS known_at, 1 AS v, report_class, year, season, month, state FROM typed
  UNION ALL
  SELECT report_id, received_at, 0, report_class,
    CASE WHEN y = floor(y) AND y BETWEEN 1800 AND 2025 THEN CAST(y AS BIGINT) END, season, month, state
  FROM forms
),
known AS (
  SELECT report_id,
    last(report_class ORDER BY known_at, v) FILTER (WHERE report_class IS NOT NULL) AS report_class,
    last(year ORDER BY known_at, v) FILTER (WHERE year IS NOT NULL) AS year,
    last(season ORDER BY known_at, v) FILTER (WHERE season IS NOT NULL) AS season,
    last(month ORDER BY known_at, v) FILTER (WHERE month IS NOT NULL) AS month,
    last(state ORDER BY known_at, v) FILTER (WHERE state IS NOT NULL) AS state
  FROM records GROUP BY report_id
),
newest AS (
  SELECT * FROM raw_repaired
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) = 1
)
SELECT n.report_id, n.ingested_at, coalesce(n.report_class, k.report_class) AS report_class,
  coalesce(n._year_r, k.year) AS year, coalesce(n.season, k.season) AS season, coalesce(n.month, k.month) AS month,
  coalesce(n.state, k.state) AS state, county, nearest_town, nearest_road, submitted_date, title, observed,
  also_noticed, other_witnesses, other_stories, time_and_conditions, environment, location_details, follow_up,
  _ts AS submitted_ts,
  list_filter([
    CASE WHEN n.month IS NULL AND k.month IS NOT NULL THEN 'month' END,
    CASE WHEN n.report_class IS NULL AND k.report_class IS NOT NULL THEN 'report_class' END,
    CASE WHEN n.season IS NULL AND k.season IS NOT NULL THEN 'season' END,
    CASE WHEN n.state IS NULL AND k.state IS NOT NULL THEN 'state' END,
    CASE WHEN n._year_r IS NULL AND k.year IS NOT NULL THEN 'year' END
  ], lambda name: name IS NOT NULL) AS filled_fields
FROM newest n LEFT JOIN known k USING (report_id)
WHERE n.report_type = 'Report' AND coalesce(n._year_r, k.year, 0) < 2020
