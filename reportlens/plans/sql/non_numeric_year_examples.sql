WITH t AS (
  SELECT year AS year_text, min(report_id) AS first_report_id
  FROM raw_repaired
  WHERE report_type = 'Report' AND year IS NOT NULL
    AND NOT coalesce(regexp_full_match(_year_t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
  GROUP BY year
)
SELECT CAST(row_number() OVER (ORDER BY first_report_id, year_text) AS INTEGER) AS rank, year_text, first_report_id
FROM t ORDER BY first_report_id, year_text LIMIT 10
