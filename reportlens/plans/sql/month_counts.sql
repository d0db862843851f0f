SELECT l.label AS month, CAST(l.ordinal AS INTEGER) AS ordinal, x.n
FROM label_orders l LEFT JOIN (SELECT month, count(*) AS n FROM clean GROUP BY month) x ON x.month = l.label
WHERE l.domain = 'month'
