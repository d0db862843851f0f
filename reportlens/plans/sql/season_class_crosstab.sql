-- Season labels by every class of the base; 0 for empty cells, null for seasons absent from the base.
WITH base AS (SELECT season, report_class FROM clean WHERE season IS NOT NULL AND report_class IS NOT NULL),
labels AS (SELECT label AS season, ordinal FROM label_orders WHERE domain = 'season'),
classes AS (SELECT DISTINCT report_class FROM base),
present AS (SELECT DISTINCT season FROM base),
cells AS (SELECT season, report_class, count(*) AS n FROM base GROUP BY ALL)
SELECT l.season, CAST(l.ordinal AS INTEGER) AS ordinal, c.report_class,
       CASE WHEN l.season IN (SELECT season FROM present) THEN CAST(coalesce(x.n, 0) AS BIGINT) END AS n
FROM labels l CROSS JOIN classes c
LEFT JOIN cells x ON x.season = l.season AND x.report_class = c.report_class
