SELECT CAST(count(*) FILTER (WHERE _cand < 1800) AS BIGINT) AS n_below, CAST(count(*) FILTER (WHERE _cand > 2025) AS BIGINT) AS n_above,
       CAST(count(*) FILTER (WHERE _cand < 1800 OR _cand > 2025) AS BIGINT) AS n_out_of_range
FROM raw_repaired WHERE report_type = 'Report'
