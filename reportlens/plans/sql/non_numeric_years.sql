WITH r AS (
  SELECT year, _year_r,
         year IS NOT NULL AND NOT coalesce(regexp_full_match(_year_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) AS nn,
         regexp_matches(year, '[0-9]{4}') AS digits
  FROM raw_repaired WHERE report_type = 'Report'
)
SELECT CAST(count(*) FILTER (WHERE nn) AS BIGINT) AS n_non_numeric, CAST(count(*) FILTER (WHERE nn AND digits) AS BIGINT) AS n_with_digits,
       CAST(count(*) FILTER (WHERE nn AND digits AND _year_r IS NOT NULL) AS BIGINT) AS n_recovered
FROM r
