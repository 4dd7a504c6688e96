SELECT 'company' AS dimension, company_name AS value, count(*) AS n_rows, count(DISTINCT id) AS n_ids, min(id) AS chosen_id FROM dim_company GROUP BY company_name HAVING count(*) >= 2
UNION ALL
SELECT 'via' AS dimension, via AS value, count(*) AS n_rows, count(DISTINCT id) AS n_ids, min(id) AS chosen_id FROM dim_via GROUP BY via HAVING count(*) >= 2
UNION ALL
SELECT 'city' AS dimension, city AS value, count(*) AS n_rows, count(DISTINCT id) AS n_ids, min(id) AS chosen_id FROM dim_city GROUP BY city HAVING count(*) >= 2
UNION ALL
SELECT 'state' AS dimension, state AS value, count(*) AS n_rows, count(DISTINCT id) AS n_ids, min(id) AS chosen_id FROM dim_state GROUP BY state HAVING count(*) >= 2
