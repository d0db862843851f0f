-- Fifty equal-width bins of the repaired year, the last bin closed, with the IQR fences.
WITH v AS (SELECT CAST(year AS DOUBLE) AS x FROM typed WHERE year IS NOT NULL),
lim AS (SELECT min(x) AS lo0, max(x) AS hi0, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
r AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
         q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM lim WHERE lo0 IS NOT NULL
),
b AS (
  SELECT CAST(g.bin AS INTEGER) AS bin, lo + CAST(g.bin - 1 AS DOUBLE) * (hi - lo) / 50.0 AS bin_low,
         lo + CAST(g.bin AS DOUBLE) * (hi - lo) / 50.0 AS bin_high, hi, lower_fence, upper_fence
  FROM r, range(1, 51) g(bin)
)
SELECT b.bin, b.bin_low, b.bin_high,
       CAST(count(v.x) AS BIGINT) AS n, b.lower_fence, b.upper_fence
FROM b LEFT JOIN v ON v.x >= b.bin_low AND (v.x < b.bin_high OR (b.bin = 50 AND v.x = b.hi))
GROUP BY b.bin, b.bin_low, b.bin_high, b.lower_fence, b.upper_fence
