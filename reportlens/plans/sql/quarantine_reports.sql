-- Non-media rows failing a check, with their reason codes in ascending order.
WITH r AS (
  SELECT report_id, ingested_at,
         list_filter([
           CASE WHEN submitted_date IS NOT NULL AND _ts IS NULL THEN 'bad_date' END,
           CASE WHEN year IS NOT NULL AND _year_r IS NULL THEN 'bad_year' END,
           CASE WHEN _year_r >= 2020 THEN 'late_year' END,
           CASE WHEN report_type IS NULL OR report_type <> 'Report' THEN 'not_report' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_repaired
  WHERE report_type IS NULL OR report_type <> 'Media Article'
)
SELECT report_id, ingested_at, reasons FROM r WHERE len(reasons) > 0
