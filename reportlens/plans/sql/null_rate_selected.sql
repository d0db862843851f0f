WITH r AS (SELECT count(*) AS b FROM sighting_reports), t AS (SELECT count(*) AS b FROM typed),
x AS (
  SELECT 'raw' AS stage, 'author' AS column_name, count(*) FILTER (WHERE author IS NULL) AS n FROM sighting_reports
  UNION ALL SELECT 'raw', 'media_source', count(*) FILTER (WHERE media_source IS NULL) FROM sighting_reports
  UNION ALL SELECT 'raw', 'source_url', count(*) FILTER (WHERE source_url IS NULL) FROM sighting_reports
  UNION ALL SELECT 'raw', 'media_issue', count(*) FILTER (WHERE media_issue IS NULL) FROM sighting_reports
  UNION ALL SELECT 'raw', 'observed_1', count(*) FILTER (WHERE observed_1 IS NULL) FROM sighting_reports
  UNION ALL SELECT 'raw', 'a_g_references', count(*) FILTER (WHERE a_g_references IS NULL) FROM sighting_reports
  UNION ALL SELECT 'typed', 'month', count(*) FILTER (WHERE month IS NULL) FROM typed
  UNION ALL SELECT 'typed', 'year', count(*) FILTER (WHERE year IS NULL) FROM typed
  UNION ALL SELECT 'typed', 'nearest_town', count(*) FILTER (WHERE nearest_town IS NULL) FROM typed
  UNION ALL SELECT 'typed', 'nearest_road', count(*) FILTER (WHERE nearest_road IS NULL) FROM typed
)
SELECT stage, column_name, CAST(n AS BIGINT) AS n_null,
       CASE WHEN (CASE stage WHEN 'raw' THEN r.b ELSE t.b END) > 0
            THEN CAST(n AS DOUBLE) / CAST(CASE stage WHEN 'raw' THEN r.b ELSE t.b END AS DOUBLE) END AS null_rate
FROM x, r, t
