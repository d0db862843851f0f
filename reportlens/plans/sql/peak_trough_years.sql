WITH c AS (SELECT year, count(*) AS n FROM dated GROUP BY year),
p90 AS (SELECT year, n FROM c WHERE year >= 1990 ORDER BY n DESC, year LIMIT 1),
t90 AS (SELECT year, n FROM c WHERE year >= 1990 ORDER BY n ASC, year LIMIT 1),
pall AS (SELECT year, n FROM c ORDER BY n DESC, year LIMIT 1)
SELECT (SELECT year FROM p90) AS peak_year_1990, (SELECT n FROM p90) AS peak_count_1990,
       (SELECT year FROM t90) AS trough_year_1990, (SELECT n FROM t90) AS trough_count_1990,
       (SELECT year FROM pall) AS peak_year_all, (SELECT n FROM pall) AS peak_count_all
