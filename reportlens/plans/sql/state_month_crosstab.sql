-- Every state by the month labels, zero-filled, with the month number.
WITH states AS (SELECT DISTINCT state FROM clean WHERE state IS NOT NULL),
labels AS (SELECT label AS month, ordinal FROM label_orders WHERE domain = 'month'),
cells AS (SELECT state, month, count(*) AS n FROM clean WHERE state IS NOT NULL GROUP BY ALL)
SELECT s.state, l.month, CAST(l.ordinal AS INT) AS month_num, CAST(coalesce(x.n, 0) AS BIGINT) AS n
FROM states s CROSS JOIN labels l
LEFT JOIN cells x ON x.state = s.state AND x.month = l.month
