WITH a AS (SELECT CAST(count(*) FILTER (WHERE season IN ('Summer', 'Fall')) AS BIGINT) AS n_sf, count(*) AS n_total FROM clean WHERE season IS NOT NULL)
SELECT n_sf AS n_summer_fall, n_total - n_sf AS n_other, n_total,
       CASE WHEN n_total > 0 THEN CAST(n_sf AS DOUBLE) / n_total * 100 END AS pct_summer_fall,
       CASE WHEN n_total > 0 THEN CAST(n_total - n_sf AS DOUBLE) / n_total * 100 END AS pct_other
FROM a
