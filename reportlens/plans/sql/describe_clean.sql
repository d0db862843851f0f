-- Count, mean, sample deviation (year only), min, quartiles and max; dates as epoch seconds.
WITH y AS (SELECT CAST(year AS BIGINT) AS x FROM clean WHERE year IS NOT NULL),
s AS (SELECT CAST(epoch(submitted_ts) AS BIGINT) AS x FROM clean WHERE submitted_ts IS NOT NULL)
SELECT 'year' AS column_name, count(x) AS n, CAST(sum(x) AS DOUBLE) / count(x) AS mean,
       CASE WHEN count(x) >= 2 THEN
         sqrt(CAST(count(x) * sum(CAST(x AS HUGEINT) * x) - sum(x) * sum(x) AS DOUBLE) / CAST(count(x) * (count(x) - 1) AS DOUBLE)) END AS std,
       CAST(min(x) AS DOUBLE) AS min, quantile_cont(x, 0.25) :: DOUBLE AS p25, quantile_cont(x, 0.5) :: DOUBLE AS p50,
       quantile_cont(x, 0.75) :: DOUBLE AS p75, CAST(max(x) AS DOUBLE) AS max
FROM y
UNION ALL
SELECT 'submitted_ts', count(x), CAST(sum(x) AS DOUBLE) / count(x), CAST(NULL AS DOUBLE),
       CAST(min(x) AS DOUBLE), quantile_cont(x, 0.25) :: DOUBLE, quantile_cont(x, 0.5) :: DOUBLE,
       quantile_cont(x, 0.75) :: DOUBLE, CAST(max(x) AS DOUBLE)
FROM s
