SELECT salary_type, count(*) AS n_postings, min(salary) AS min_salary, max(salary) AS max_salary, avg(salary) AS avg_salary, median(salary) AS median_salary FROM fact_job WHERE salary IS NOT NULL AND NOT isnan(salary) GROUP BY 1
