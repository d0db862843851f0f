SELECT report_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM sighting_reports GROUP BY report_id HAVING count(*) > 1
