SELECT year, count(*) AS n FROM dated GROUP BY year
