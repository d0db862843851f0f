WITH c AS (SELECT year, count(*) AS n FROM dated GROUP BY year),
p AS (SELECT year, n FROM c ORDER BY n DESC, year LIMIT 1)
SELECT CAST(count(*) FILTER (WHERE year < 1995) AS BIGINT) AS n_before_1995,
       CAST(count(*) FILTER (WHERE year >= 1995 AND year < 2010) AS BIGINT) AS n_1995_2009,
       CAST(count(*) FILTER (WHERE year >= 2010) AS BIGINT) AS n_from_2010,
       (SELECT year FROM p) AS peak_year, (SELECT n FROM p) AS peak_count
FROM dated
