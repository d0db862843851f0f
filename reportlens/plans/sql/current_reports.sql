-- Latest delivered version of every report number; rows tied on (report_id, ingested_at) are copies.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) AS rn FROM sighting_reports
) WHERE rn = 1
