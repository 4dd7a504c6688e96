SELECT job_id, count(*) AS n_rows, count(DISTINCT (job_id, company_id, via_id, city_id, state_id, title, description, extensions, posted_at, schedule_type, wfh, timestamp, salary_type, salary, skills)) AS n_distinct_rows FROM fact_job GROUP BY job_id HAVING count(*) >= 2
