SELECT l.label AS season, CAST(l.ordinal AS INTEGER) AS ordinal, x.n
FROM label_orders l LEFT JOIN (SELECT season, count(*) AS n FROM clean GROUP BY season) x ON x.season = l.label
WHERE l.domain = 'season'
