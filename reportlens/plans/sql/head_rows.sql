SELECT *, CAST(row_number() OVER (ORDER BY report_id, ingested_at) AS INTEGER) AS row_rank
FROM sighting_reports ORDER BY report_id, ingested_at LIMIT 5
