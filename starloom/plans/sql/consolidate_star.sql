WITH company_ids AS (
  SELECT id, min(company_name) AS value FROM dim_company GROUP BY id
), company_kept AS (
  SELECT id, min(id) OVER (PARTITION BY value) AS kept FROM company_ids
), via_ids AS (
  SELECT id, min(via) AS value FROM dim_via GROUP BY id
), via_kept AS (
  SELECT id, min(id) OVER (PARTITION BY value) AS kept FROM via_ids
), city_ids AS (
  SELECT id, min(city) AS value FROM dim_city GROUP BY id
), city_kept AS (
  SELECT id, min(id) OVER (PARTITION BY value) AS kept FROM city_ids
), state_ids AS (
  SELECT id, min(state) AS value FROM dim_state GROUP BY id
), state_kept AS (
  SELECT id, min(id) OVER (PARTITION BY value) AS kept FROM state_ids
)
SELECT DISTINCT f.job_id, coalesce(company.kept, f.company_id) AS company_id, coalesce(via.kept, f.via_id) AS via_id, coalesce(city.kept, f.city_id) AS city_id, coalesce(state.kept, f.state_id) AS state_id,
  f.title, f.description, f.extensions, f.posted_at, f.schedule_type, f.wfh, f.timestamp, f.salary_type, f.salary, f.skills
FROM fact_job f
LEFT JOIN company_kept company ON company.id = f.company_id
LEFT JOIN via_kept via ON via.id = f.via_id
LEFT JOIN city_kept city ON city.id = f.city_id
LEFT JOIN state_kept state ON state.id = f.state_id
