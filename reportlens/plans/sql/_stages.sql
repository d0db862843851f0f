-- Cleaning stages of the report table in DuckDB SQL, used as common table
-- expressions by the reference queries beside this file.
-- typed: report rows with the repaired year and the parsed submission date.
typed_base AS (
  SELECT *,
    regexp_replace(year, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS _year_t,
    regexp_replace(regexp_replace(
      regexp_replace(submitted_date, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
      '^[A-Za-z]+, ', ''), '[.]$', '') AS _date_t
  FROM sighting_reports
),
typed_cand AS (
  SELECT *,
    CASE WHEN regexp_full_match(_year_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(_year_t AS DOUBLE)
         ELSE TRY_CAST(regexp_extract(year, '[0-9]{4}') AS DOUBLE) END AS _cand,
    CASE
      WHEN regexp_full_match(_date_t, '([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})') THEN
        TRY_CAST(printf('%04d-%02d-%02d',
          CAST(regexp_extract(_date_t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 3) AS INTEGER),
          CASE lower(regexp_extract(_date_t, '^([A-Za-z]+) ', 1))
            WHEN 'january' THEN 1 WHEN 'jan' THEN 1 WHEN 'february' THEN 2 WHEN 'feb' THEN 2
            WHEN 'march' THEN 3 WHEN 'mar' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4
            WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'jun' THEN 6 WHEN 'july' THEN 7 WHEN 'jul' THEN 7
            WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9 WHEN 'sep' THEN 9
            WHEN 'october' THEN 10 WHEN 'oct' THEN 10 WHEN 'november' THEN 11 WHEN 'nov' THEN 11
            WHEN 'december' THEN 12 WHEN 'dec' THEN 12 ELSE 99 END,
          CAST(regexp_extract(_date_t, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 2) AS INTEGER)) AS DATE)
      WHEN regexp_full_match(_date_t, '([0-9]{4})-([0-9]{2})-([0-9]{2})') THEN
        TRY_CAST(_date_t AS DATE)
      WHEN regexp_full_match(_date_t, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})') THEN
        TRY_CAST(printf('%04d-%02d-%02d',
          CAST(regexp_extract(_date_t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) AS INTEGER),
          CAST(regexp_extract(_date_t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1) AS INTEGER),
          CAST(regexp_extract(_date_t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2) AS INTEGER)) AS DATE)
    END AS _date_d
  FROM typed_base
),
raw_repaired AS (
  SELECT *,
    CASE WHEN _cand = floor(_cand) AND _cand BETWEEN 1800 AND 2025 THEN CAST(_cand AS BIGINT) END AS _year_r,
    CAST(_date_d AS TIMESTAMP) AS _ts
  FROM typed_cand
),
typed AS (
  SELECT report_id, ingested_at, report_class, _year_r AS year, season, month, state, county,
         nearest_town, nearest_road, submitted_date, title, observed, also_noticed, other_witnesses,
         other_stories, time_and_conditions, environment, location_details, follow_up, _ts AS submitted_ts
  FROM raw_repaired
  WHERE report_type = 'Report'
),
clean AS (
  SELECT * FROM typed WHERE year IS NULL OR year < 2020
),
dated AS (
  SELECT *, CAST(floor(year / 10) * 10 AS BIGINT) AS decade FROM clean WHERE year IS NOT NULL
)
