SELECT job_id, company_name, title, timestamp, salary, r AS reason FROM (SELECT *, concat_ws(',', CASE WHEN job_id IS NULL THEN 'job_id' END, CASE WHEN timestamp IS NOT NULL AND NOT regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN 'timestamp' END, CASE WHEN salary IS NOT NULL AND NOT regexp_full_match(salary, '[+-]?\d+(\.\d+)?') THEN 'salary' END) AS r FROM posting_exceptions) WHERE r <> ''
