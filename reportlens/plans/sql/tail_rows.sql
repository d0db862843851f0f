SELECT *, CAST(row_number() OVER (ORDER BY report_id, ingested_at) AS INTEGER) AS row_rank
FROM (SELECT * FROM sighting_reports ORDER BY report_id DESC, ingested_at DESC LIMIT 5)
