SELECT r_state.value AS state, r_city.value AS city, count(*) AS n_postings FROM fact_job f LEFT JOIN (SELECT id, min(city) AS value FROM dim_city GROUP BY id) r_city ON r_city.id = f.city_id LEFT JOIN (SELECT id, min(state) AS value FROM dim_state GROUP BY id) r_state ON r_state.id = f.state_id GROUP BY 1, 2
