WITH std AS (
  SELECT seq, country AS location,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases,
         CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END AS people_vaccinated,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population
  FROM daily_reports
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY seq DESC) AS rn FROM std
), clean AS (
  SELECT location, date, new_cases, people_vaccinated, population FROM ranked
  WHERE rn = 1 AND location IS NOT NULL
)
SELECT * FROM clean ORDER BY date ASC NULLS LAST, location
