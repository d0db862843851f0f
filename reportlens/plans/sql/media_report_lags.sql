-- Monthly articles against the reports of later months.
WITH newest AS (
  SELECT * FROM raw_repaired
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) = 1
),
dated AS (
  SELECT year(_ts) * 12 + month(_ts) AS m, report_type FROM newest
  WHERE report_type IN ('Report', 'Media Article') AND _ts IS NOT NULL
),
months AS (
  SELECT r.m, count(*) FILTER (WHERE report_type = 'Media Article') AS articles,
    count(*) FILTER (WHERE report_type = 'Report') AS reports
  FROM (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM dated) r LEFT JOIN dated USING (m) GROUP BY r.m
)
SELECT CAST(lag AS INTEGER) AS lag, count(b.m) AS n_months, corr(a.articles, b.reports) FILTER (WHERE b.m IS NOT NULL) AS pearson
FROM range(13) AS l(lag) LEFT JOIN months a ON true LEFT JOIN months b ON b.m = a.m + lag
GROUP BY lag
