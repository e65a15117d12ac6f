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
  WHERE rn = 1 AND location IN ('Ecuador', 'Argentina')
), inc AS (
SELECT date AS fecha, location AS pais,
       avg(CASE WHEN population <> 0 THEN new_cases / population * 100000 END)
         OVER (PARTITION BY location ORDER BY date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS incidencia_7d
FROM clean
), c AS (SELECT CAST(count(*) FILTER (WHERE incidencia_7d < 0 OR incidencia_7d > 2000) AS BIGINT) AS v FROM inc)
SELECT 'incidence_range' AS check_name, 'incidencia_7d' AS column_name, v = 0 AS passed, 'WARN' AS severity, v AS violations,
       printf('%d values lie beyond 0 to 2000', v) AS message FROM c
