WITH std AS (
  SELECT seq, fetch_id, country AS location, date AS date_text,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases,
         CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END AS people_vaccinated,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population
  FROM daily_reports
)
SELECT location,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS missing_date,
       CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS missing_population,
       CAST(count(*) - count(DISTINCT struct_pack(d := date)) AS BIGINT) AS duplicate_surplus,
       CAST(count(*) FILTER (WHERE population <= 0) AS BIGINT) AS nonpositive_population,
       CAST(count(*) FILTER (WHERE new_cases < 0) AS BIGINT) AS negative_cases
FROM std WHERE location IS NOT NULL GROUP BY location
