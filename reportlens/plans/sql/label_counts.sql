SELECT CAST(count(*) FILTER (WHERE season = 'Summer') AS BIGINT) AS n_summer, CAST(count(*) FILTER (WHERE season = 'Fall') AS BIGINT) AS n_fall,
       CAST(count(*) FILTER (WHERE month = 'October') AS BIGINT) AS n_october
FROM clean
