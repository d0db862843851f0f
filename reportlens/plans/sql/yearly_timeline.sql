SELECT year, count(*) AS n, year >= 1995 AS from_marker FROM dated WHERE year >= 1950 GROUP BY year
