-- Arrivals per calendar day of ingestion by report type.
SELECT CAST(ingested_at AS DATE) AS ingest_day, count(*) AS n_rows,
       count(*) FILTER (WHERE report_type = 'Report') AS n_reports,
       count(*) FILTER (WHERE report_type = 'Media Article') AS n_media,
       count(*) FILTER (WHERE report_type IS NULL OR report_type NOT IN ('Report', 'Media Article')) AS n_other
FROM sighting_reports GROUP BY ALL
