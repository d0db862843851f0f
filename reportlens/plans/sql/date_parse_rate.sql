SELECT count(*) AS n_rows, count(submitted_ts) AS n_parsed,
       CASE WHEN count(*) > 0 THEN CAST(count(submitted_ts) AS DOUBLE) / count(*) * 100 END AS pct_parsed
FROM typed
