SELECT state, year, count(*) AS n FROM dated WHERE state IS NOT NULL GROUP BY ALL
