-- Per month, box statistics of the per-year counts of that month (observed year-months only).
WITH ym AS (
  SELECT c.year, c.month, l.ordinal AS month_num, count(*) AS n
  FROM clean c JOIN label_orders l ON l.domain = 'month' AND l.label = c.month
  WHERE c.year IS NOT NULL GROUP BY c.year, c.month, l.ordinal
),
q AS (
  SELECT month, month_num, count(*) AS n_years, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS med,
         quantile_cont(n, 0.75) AS q3
  FROM ym GROUP BY month, month_num
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.month, CAST(f.month_num AS INTEGER) AS month_num, f.n_years, CAST(f.q1 AS DOUBLE) AS q1,
       CAST(f.med AS DOUBLE) AS median, CAST(f.q3 AS DOUBLE) AS q3,
       CAST(least(f.q1, min(CASE WHEN ym.n >= f.lo THEN ym.n END)) AS DOUBLE) AS whisker_low,
       CAST(greatest(f.q3, max(CASE WHEN ym.n <= f.hi THEN ym.n END)) AS DOUBLE) AS whisker_high,
       CAST(count(*) FILTER (WHERE ym.n < f.lo OR ym.n > f.hi) AS BIGINT) AS n_outliers
FROM f JOIN ym USING (month)
GROUP BY f.month, f.month_num, f.n_years, f.q1, f.med, f.q3
