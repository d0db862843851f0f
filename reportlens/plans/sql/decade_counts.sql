SELECT decade, count(*) AS n FROM dated GROUP BY decade
