SELECT 'season' AS column_name, season AS value, count(*) AS n_rows FROM clean
WHERE season IS NOT NULL AND season NOT IN (SELECT label FROM label_orders WHERE domain = 'season') GROUP BY season
UNION ALL
SELECT 'month', month, count(*) FROM clean
WHERE month IS NOT NULL AND month NOT IN (SELECT label FROM label_orders WHERE domain = 'month') GROUP BY month
