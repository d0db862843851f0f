WITH q AS (SELECT quantile_cont(year, 0.25) AS q1, quantile_cont(year, 0.5) AS med, quantile_cont(year, 0.75) AS q3 FROM typed),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT CAST(any_value(f.q1) AS DOUBLE) AS q1, CAST(any_value(f.med) AS DOUBLE) AS median, CAST(any_value(f.q3) AS DOUBLE) AS q3,
       least(any_value(f.q1), min(CASE WHEN t.year >= f.lo THEN t.year END)) :: DOUBLE AS whisker_low,
       greatest(any_value(f.q3), max(CASE WHEN t.year <= f.hi THEN t.year END)) :: DOUBLE AS whisker_high,
       CAST(count(*) FILTER (WHERE t.year < f.lo OR t.year > f.hi) AS BIGINT) AS n_outliers
FROM f LEFT JOIN (SELECT year FROM typed WHERE year IS NOT NULL) t ON true
