SELECT submitted_date, count(*) AS n_rows FROM typed
WHERE submitted_date IS NOT NULL AND submitted_ts IS NULL GROUP BY submitted_date
