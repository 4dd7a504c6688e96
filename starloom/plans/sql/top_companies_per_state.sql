WITH c AS (SELECT r_state.value AS state, r_company.value AS company_name, count(*) AS n_postings FROM fact_job f LEFT JOIN (SELECT id, min(company_name) AS value FROM dim_company GROUP BY id) r_company ON r_company.id = f.company_id LEFT JOIN (SELECT id, min(state) AS value FROM dim_state GROUP BY id) r_state ON r_state.id = f.state_id WHERE r_company.value IS NOT NULL GROUP BY 1, 2)
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY n_postings DESC, company_name) AS INTEGER) AS rank, company_name, n_postings FROM c QUALIFY rank <= 3
