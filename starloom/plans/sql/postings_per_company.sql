SELECT r_company.value AS company_name, count(*) AS n_postings, count(DISTINCT f.job_id) AS n_jobs FROM fact_job f LEFT JOIN (SELECT id, min(company_name) AS value FROM dim_company GROUP BY id) r_company ON r_company.id = f.company_id GROUP BY 1
