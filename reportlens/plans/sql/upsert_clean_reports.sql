-- Clean rules applied to the latest version of every report.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) AS rn FROM raw_repaired
  ) WHERE rn = 1
)
SELECT report_id, ingested_at, report_class, _year_r AS year, season, month, state, county,
       nearest_town, nearest_road, submitted_date, title, observed, also_noticed, other_witnesses,
       other_stories, time_and_conditions, environment, location_details, follow_up, _ts AS submitted_ts
FROM cur WHERE report_type = 'Report' AND (_year_r IS NULL OR _year_r < 2020)
