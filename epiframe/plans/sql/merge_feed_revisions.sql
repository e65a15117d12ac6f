WITH typed AS (
  SELECT seq, fetch_id, country,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         new_cases, new_deaths, total_cases, people_vaccinated, population, code, continent
  FROM daily_reports
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY seq DESC) AS rn FROM typed
)
SELECT seq, fetch_id, country, date, new_cases, new_deaths, total_cases, people_vaccinated, population, code, continent
FROM ranked WHERE rn = 1
