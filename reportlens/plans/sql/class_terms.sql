-- Reports of each class that contain a word, and the odds ratio.
WITH newest AS (
  SELECT * FROM raw_repaired
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY ingested_at DESC) = 1
),
reports AS (
  SELECT report_class = 'Class A' AS is_a,
    list_distinct(list_transform(regexp_extract_all(observed, '\p{L}+'), lambda w: lower(w))) AS words
  FROM newest
  WHERE report_type = 'Report' AND coalesce(_year_r, 0) < 2020 AND observed IS NOT NULL
    AND report_class IN ('Class A', 'Class B')
),
totals AS (SELECT count(*) FILTER (WHERE is_a) AS a, count(*) FILTER (WHERE NOT is_a) AS b FROM reports),
words AS (
  SELECT word, count(*) FILTER (WHERE is_a) AS n_class_a, count(*) FILTER (WHERE NOT is_a) AS n_class_b
  FROM (SELECT is_a, unnest(words) AS word FROM reports) GROUP BY word
)
SELECT word, n_class_a, n_class_b,
  ((n_class_a + 0.5::DOUBLE) / (a - n_class_a + 0.5::DOUBLE)) / ((n_class_b + 0.5::DOUBLE) / (b - n_class_b + 0.5::DOUBLE)) AS odds_ratio
FROM words, totals
