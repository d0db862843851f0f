SELECT 'raw' AS stage, 'report_type' AS column_name, report_type AS value, count(*) AS n FROM sighting_reports WHERE report_type IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'raw', 'report_class', report_class, count(*) FROM sighting_reports WHERE report_class IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'clean', 'report_class', report_class, count(*) FROM clean WHERE report_class IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'clean', 'season', season, count(*) FROM clean WHERE season IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'clean', 'month', month, count(*) FROM clean WHERE month IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'clean', 'state', state, count(*) FROM clean WHERE state IS NOT NULL GROUP BY ALL
