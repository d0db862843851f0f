SELECT count(*) AS raw_rows,
       CAST(count(*) FILTER (WHERE report_type = 'Media Article') AS BIGINT) AS media_rows,
       CAST(count(*) FILTER (WHERE report_type IS NULL OR report_type NOT IN ('Report', 'Media Article')) AS BIGINT) AS other_type_rows,
       (SELECT count(*) FROM typed) AS typed_rows,
       (SELECT count(*) FROM typed WHERE year >= 2020) AS cutoff_removed,
       (SELECT count(*) FROM clean) AS clean_rows
FROM sighting_reports
