WITH rows_n AS (SELECT count(*) AS b FROM sighting_reports),
counts AS (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM sighting_reports) ON COLUMNS(*) INTO NAME column_name VALUE n)
SELECT column_name, CAST(n AS DOUBLE) / CAST(b AS DOUBLE) AS null_fraction
FROM counts, rows_n WHERE b > 0 AND CAST(n AS DOUBLE) / CAST(b AS DOUBLE) > 0.9
