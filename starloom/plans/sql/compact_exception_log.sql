SELECT job_id, company_name, via, location, title, description, extensions, posted_at, schedule_type, wfh, timestamp, salary_type, salary, skills, count(*) AS n_copies FROM posting_exceptions GROUP BY ALL
