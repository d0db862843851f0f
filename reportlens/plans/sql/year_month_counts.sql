SELECT c.year, c.month, CAST(l.ordinal AS INTEGER) AS month_num, count(*) AS n
FROM clean c JOIN label_orders l ON l.domain = 'month' AND l.label = c.month
WHERE c.year IS NOT NULL GROUP BY c.year, c.month, l.ordinal
