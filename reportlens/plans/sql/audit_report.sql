WITH m AS (
  SELECT (SELECT count(*) FROM sighting_reports) AS raw_rows, 28 AS raw_columns,
         (SELECT count(*) FILTER (WHERE report_type = 'Media Article') FROM sighting_reports) AS media_rows,
         (SELECT count(*) FROM typed) AS typed_rows, 21 AS typed_columns,
         (SELECT count(*) FILTER (WHERE year IS NOT NULL AND NOT coalesce(regexp_full_match(_year_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false))
            FROM raw_repaired WHERE report_type = 'Report') AS non_numeric_years,
         (SELECT count(*) FILTER (WHERE _cand < 1800 OR _cand > 2025) FROM raw_repaired WHERE report_type = 'Report') AS year_range_violations,
         (SELECT count(*) FILTER (WHERE year IS NULL) FROM typed) AS year_null,
         (SELECT min(year) FROM typed) AS year_min, (SELECT max(year) FROM typed) AS year_max,
         (SELECT count(submitted_ts) FROM typed) AS dates_parsed,
         (SELECT CASE WHEN count(*) > 0 THEN CAST(count(submitted_ts) AS DOUBLE) / count(*) * 100 END FROM typed) AS date_parse_pct,
         (SELECT count(*) FROM typed WHERE year >= 2020) AS cutoff_removed,
         (SELECT count(*) FROM clean) AS clean_rows
)
SELECT unnest([
  {'metric': 'raw_rows', 'value': CAST(raw_rows AS DOUBLE)},
  {'metric': 'raw_columns', 'value': CAST(raw_columns AS DOUBLE)},
  {'metric': 'media_rows', 'value': CAST(media_rows AS DOUBLE)},
  {'metric': 'typed_rows', 'value': CAST(typed_rows AS DOUBLE)},
  {'metric': 'typed_columns', 'value': CAST(typed_columns AS DOUBLE)},
  {'metric': 'non_numeric_years', 'value': CAST(non_numeric_years AS DOUBLE)},
  {'metric': 'year_range_violations', 'value': CAST(year_range_violations AS DOUBLE)},
  {'metric': 'year_null', 'value': CAST(year_null AS DOUBLE)},
  {'metric': 'year_min', 'value': CAST(year_min AS DOUBLE)},
  {'metric': 'year_max', 'value': CAST(year_max AS DOUBLE)},
  {'metric': 'dates_parsed', 'value': CAST(dates_parsed AS DOUBLE)},
  {'metric': 'date_parse_pct', 'value': CAST(date_parse_pct AS DOUBLE)},
  {'metric': 'cutoff_removed', 'value': CAST(cutoff_removed AS DOUBLE)},
  {'metric': 'clean_rows', 'value': CAST(clean_rows AS DOUBLE)}
], recursive := true) FROM m
