SELECT year AS year_text, count(*) AS n_rows, any_value(_cand) AS candidate, any_value(_year_r) AS repaired_year
FROM raw_repaired WHERE report_type = 'Report' AND year IS NOT NULL GROUP BY year
