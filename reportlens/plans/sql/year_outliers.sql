WITH q AS (SELECT count(year) AS n, quantile_cont(year, 0.25) AS q1, quantile_cont(year, 0.75) AS q3 FROM typed),
f AS (SELECT n, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
o AS (
  SELECT CAST(count(*) FILTER (WHERE t.year < f.lo) AS BIGINT) AS n_low, CAST(count(*) FILTER (WHERE t.year > f.hi) AS BIGINT) AS n_high,
         min(CASE WHEN t.year < f.lo OR t.year > f.hi THEN t.year END) AS min_outlier,
         max(CASE WHEN t.year < f.lo OR t.year > f.hi THEN t.year END) AS max_outlier,
         any_value(f.n) AS n
  FROM typed t, f WHERE t.year IS NOT NULL
)
SELECT n_low, n_high, n_low + n_high AS n_outliers,
       CASE WHEN n > 0 THEN CAST(n_low + n_high AS DOUBLE) / CAST(n AS DOUBLE) * 100 END AS pct_outliers,
       min_outlier, max_outlier
FROM o
