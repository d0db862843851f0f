SELECT CAST(row_number() OVER (ORDER BY n DESC, state) AS INTEGER) AS rank, state, n
FROM (SELECT state, count(*) AS n FROM clean WHERE state IS NOT NULL GROUP BY state ORDER BY n DESC, state LIMIT 15)
