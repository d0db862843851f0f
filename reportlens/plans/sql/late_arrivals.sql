SELECT CAST(year(ingested_at) AS INTEGER) AS ingest_year, count(*) AS n_rows, count(submitted_ts) AS n_dated,
       count(*) FILTER (WHERE CAST(submitted_ts AS DATE) + INTERVAL 365 DAY <= CAST(ingested_at AS DATE)) AS n_late,
       CAST(max(date_diff('day', CAST(submitted_ts AS DATE), CAST(ingested_at AS DATE))) AS INTEGER) AS max_delay_days
FROM typed GROUP BY ALL
