SELECT month, count(*) AS n FROM clean WHERE month IS NOT NULL GROUP BY month ORDER BY n DESC, month ASC LIMIT 1
