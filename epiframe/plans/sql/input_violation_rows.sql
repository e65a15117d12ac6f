WITH std AS (
  SELECT seq, country AS location, date AS date_text,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases
  FROM daily_reports
), top AS (
  SELECT *, max(seq) OVER (PARTITION BY location, day) AS top_seq FROM std
), flagged AS (
  SELECT seq, location, date_text, 'missing_location' AS rule FROM top WHERE location IS NULL
  UNION ALL SELECT seq, location, date_text, 'missing_date' FROM top WHERE date_text IS NULL
  UNION ALL SELECT seq, location, date_text, 'invalid_date' FROM top WHERE date_text IS NOT NULL AND day IS NULL
  UNION ALL SELECT seq, location, date_text, 'future_date' FROM top WHERE day > current_date
  UNION ALL SELECT seq, location, date_text, 'missing_population' FROM top WHERE population IS NULL
  UNION ALL SELECT seq, location, date_text, 'nonpositive_population' FROM top WHERE population <= 0
  UNION ALL SELECT seq, location, date_text, 'negative_cases' FROM top WHERE new_cases < 0
  UNION ALL SELECT seq, location, date_text, 'superseded' FROM top WHERE seq < top_seq
)
SELECT DISTINCT seq, rule, location, date_text FROM flagged
