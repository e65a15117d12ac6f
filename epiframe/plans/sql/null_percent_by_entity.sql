SELECT country AS location,
       CAST(count(*) AS BIGINT) AS rows,
       round_even(count(*) FILTER (WHERE new_cases IS NULL OR isnan(new_cases)) * 100.0 / count(*) * 100, 0) / 100 AS pct_null_new_cases,
       round_even(count(*) FILTER (WHERE people_vaccinated IS NULL OR isnan(people_vaccinated)) * 100.0 / count(*) * 100, 0) / 100 AS pct_null_people_vaccinated
FROM daily_reports WHERE country IS NOT NULL GROUP BY country
