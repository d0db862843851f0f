SELECT min(year) AS min_year, max(year) AS max_year, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS n_null_year FROM typed
