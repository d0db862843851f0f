WITH c AS (SELECT report_class, count(*) AS n FROM clean WHERE report_class IS NOT NULL GROUP BY report_class),
t AS (SELECT report_class, n, sum(n) OVER () AS b FROM c)
SELECT report_class, n,
       CASE WHEN b > 0 THEN
         CAST(((n * 1000) // b + CASE WHEN 2 * ((n * 1000) % b) > b THEN 1
                                      WHEN 2 * ((n * 1000) % b) = b AND ((n * 1000) // b) % 2 = 1 THEN 1
                                      ELSE 0 END) AS DOUBLE) / 10.0 END AS pct
FROM t
