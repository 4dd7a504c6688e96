SELECT f.job_id, r_company.value AS company_name, r_via.value AS via, r_city.value AS city, r_state.value AS state, f.title, f.schedule_type, f.wfh, f.timestamp, f.salary_type, f.salary FROM fact_job f LEFT JOIN (SELECT id, min(company_name) AS value FROM dim_company GROUP BY id) r_company ON r_company.id = f.company_id LEFT JOIN (SELECT id, min(via) AS value FROM dim_via GROUP BY id) r_via ON r_via.id = f.via_id LEFT JOIN (SELECT id, min(city) AS value FROM dim_city GROUP BY id) r_city ON r_city.id = f.city_id LEFT JOIN (SELECT id, min(state) AS value FROM dim_state GROUP BY id) r_state ON r_state.id = f.state_id
