WITH p AS (SELECT r_company.value AS company_name, r_via.value AS via, count(*) AS n FROM fact_job f LEFT JOIN (SELECT id, min(company_name) AS value FROM dim_company GROUP BY id) r_company ON r_company.id = f.company_id LEFT JOIN (SELECT id, min(via) AS value FROM dim_via GROUP BY id) r_via ON r_via.id = f.via_id WHERE r_company.value IS NOT NULL GROUP BY 1, 2)
SELECT company_name, count(via) AS n_boards, arg_min(via, (-n, via)) FILTER (WHERE via IS NOT NULL) AS top_board FROM p GROUP BY 1
