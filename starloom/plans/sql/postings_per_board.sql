SELECT r_via.value AS via, count(*) AS n_postings, count(DISTINCT r_company.value) AS n_companies FROM fact_job f LEFT JOIN (SELECT id, min(company_name) AS value FROM dim_company GROUP BY id) r_company ON r_company.id = f.company_id LEFT JOIN (SELECT id, min(via) AS value FROM dim_via GROUP BY id) r_via ON r_via.id = f.via_id GROUP BY 1
