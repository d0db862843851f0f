-- Report rows per (state, class), whatever their year.
SELECT state, report_class, count(*) AS n FROM sighting_reports
WHERE report_type = 'Report' AND state IS NOT NULL AND report_class IS NOT NULL GROUP BY ALL
