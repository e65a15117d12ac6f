WITH std AS (
  SELECT seq, fetch_id, country AS location, date AS date_text,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases,
         CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END AS people_vaccinated,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population
  FROM daily_reports
), one AS (
  SELECT DISTINCT ON (seq) seq, location, date, new_cases FROM std WHERE location IS NOT NULL AND date IS NOT NULL
)
SELECT location, date, CAST(count(*) AS BIGINT) AS reports, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min_null(new_cases, seq) AS first_new_cases, arg_max_null(new_cases, seq) AS last_new_cases,
       NOT (arg_min_null(new_cases, seq) IS NOT DISTINCT FROM arg_max_null(new_cases, seq)) AS changed
FROM one GROUP BY location, date HAVING count(*) >= 2
