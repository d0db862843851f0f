-- Quartiles (linear interpolation) and 1.5-IQR fences of the repaired year over typed rows.
WITH q AS (SELECT count(year) AS n, quantile_cont(year, 0.25) AS q1, quantile_cont(year, 0.75) AS q3 FROM typed)
SELECT n, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3, CAST(q3 - q1 AS DOUBLE) AS iqr,
       CAST(q1 - 1.5 * (q3 - q1) AS DOUBLE) AS lower_fence, CAST(q3 + 1.5 * (q3 - q1) AS DOUBLE) AS upper_fence
FROM q
