SELECT job_id, 'company_id' AS key_column, company_id AS key_value FROM fact_job f WHERE NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.id = f.company_id)
UNION ALL
SELECT job_id, 'via_id' AS key_column, via_id AS key_value FROM fact_job f WHERE NOT EXISTS (SELECT 1 FROM dim_via d WHERE d.id = f.via_id)
UNION ALL
SELECT job_id, 'city_id' AS key_column, city_id AS key_value FROM fact_job f WHERE NOT EXISTS (SELECT 1 FROM dim_city d WHERE d.id = f.city_id)
UNION ALL
SELECT job_id, 'state_id' AS key_column, state_id AS key_value FROM fact_job f WHERE NOT EXISTS (SELECT 1 FROM dim_state d WHERE d.id = f.state_id)
