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
), sums AS (
  SELECT location, date,
         CASE WHEN count(new_cases) OVER w7 = 7 THEN sum(new_cases) OVER w7 END AS casos_semana
  FROM clean
  WINDOW w7 AS (PARTITION BY location ORDER BY date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), lagged AS (
  SELECT date AS semana_fin, location AS pais, casos_semana,
         lag(casos_semana, 7) OVER (PARTITION BY location ORDER BY date ASC NULLS LAST) AS casos_semana_prev
  FROM sums
)
, gro AS (
SELECT semana_fin, pais, casos_semana, factor_crec_7d FROM (
  SELECT semana_fin, pais, casos_semana,
         CASE WHEN casos_semana_prev <> 0 THEN casos_semana / casos_semana_prev
              WHEN casos_semana_prev = 0 AND casos_semana > 0 THEN CAST('Infinity' AS DOUBLE)
              WHEN casos_semana_prev = 0 AND casos_semana < 0 THEN CAST('-Infinity' AS DOUBLE)
         END AS factor_crec_7d
  FROM lagged
) WHERE casos_semana IS NOT NULL AND factor_crec_7d IS NOT NULL
), c AS (SELECT CAST(count(*) FILTER (WHERE factor_crec_7d IS NULL OR factor_crec_7d < 0) AS BIGINT) AS v FROM gro)
SELECT 'growth_factor' AS check_name, 'factor_crec_7d' AS column_name, v = 0 AS passed, 'WARN' AS severity, v AS violations,
       printf('%d growth factors cannot be used', v) AS message FROM c
