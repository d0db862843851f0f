SELECT 'raw' AS stage, (SELECT count(*) FROM sighting_reports) AS n_rows, CAST(28 AS BIGINT) AS n_columns
UNION ALL SELECT 'typed', (SELECT count(*) FROM typed), 21
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean), 21
