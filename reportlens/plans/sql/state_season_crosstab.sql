-- Every state by season labels, zero-filled.
WITH states AS (SELECT DISTINCT state FROM clean WHERE state IS NOT NULL),
labels AS (SELECT label AS season FROM label_orders WHERE domain = 'season'),
cells AS (SELECT state, season, count(*) AS n FROM clean WHERE state IS NOT NULL GROUP BY ALL)
SELECT s.state, l.season, CAST(coalesce(x.n, 0) AS BIGINT) AS n
FROM states s CROSS JOIN labels l
LEFT JOIN cells x ON x.state = s.state AND x.season = l.season
