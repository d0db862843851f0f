WITH c AS (SELECT year, count(*) AS n FROM dated WHERE year >= 1990 GROUP BY year)
SELECT count(*) AS n_years, avg(n) :: DOUBLE AS mean_count, quantile_cont(n, 0.5) :: DOUBLE AS median_count,
       max(n) AS max_count, min(n) AS min_count
FROM c
