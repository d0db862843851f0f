WITH q AS (SELECT quantile_cont(year, 0.25) AS q1, quantile_cont(year, 0.75) AS q3 FROM typed),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT t.report_id, t.ingested_at, t.year, CASE WHEN t.year < f.lo THEN 'low' ELSE 'high' END AS side
FROM typed t, f WHERE t.year < f.lo OR t.year > f.hi
