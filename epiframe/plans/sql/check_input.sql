WITH std AS (
  SELECT seq, fetch_id, country AS location, date AS date_text,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases,
         CASE WHEN isnan(people_vaccinated) THEN NULL ELSE people_vaccinated END AS people_vaccinated,
         CASE WHEN isnan(population) THEN NULL ELSE population END AS population
  FROM daily_reports
), counts AS (
  SELECT 
         CAST(count(*) FILTER (WHERE date > current_date) AS BIGINT) AS v_future,
         CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS v_loc,
         CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS v_date,
         CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS v_pop,
         CAST(count(*) - count(DISTINCT struct_pack(l := location, d := date)) AS BIGINT) AS v_dup,
         CAST(count(*) FILTER (WHERE population <= 0) AS BIGINT) AS v_pos,
         CAST(count(*) FILTER (WHERE new_cases < 0) AS BIGINT) AS v_neg
  FROM std 
)
SELECT  r.* FROM counts, LATERAL (VALUES
  ('no_future', 'date', v_future = 0, 'WARN', v_future, printf('%d reports come from the future', v_future)),
  ('required', 'location', v_loc = 0, CASE WHEN v_loc = 0 THEN 'WARN' ELSE 'ERROR' END, v_loc, printf('%d reports lack this key', v_loc)),
  ('required', 'date', v_date = 0, CASE WHEN v_date = 0 THEN 'WARN' ELSE 'ERROR' END, v_date, printf('%d reports lack this key', v_date)),
  ('required', 'population', v_pop = 0, CASE WHEN v_pop = 0 THEN 'WARN' ELSE 'ERROR' END, v_pop, printf('%d reports lack this key', v_pop)),
  ('unique', 'location,date', v_dup = 0, 'WARN', v_dup, printf('%d reports repeat an entity and day', v_dup)),
  ('positive', 'population', v_pos = 0, CASE WHEN v_pos = 0 THEN 'WARN' ELSE 'ERROR' END, v_pos, printf('%d reports give no usable population', v_pos)),
  ('revisions', 'new_cases', true, 'WARN', v_neg, printf('%d reports take cases back', v_neg))
) AS r(check_name, column_name, passed, severity, violations, message)
