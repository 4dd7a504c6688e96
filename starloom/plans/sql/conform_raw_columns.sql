SELECT _file, _line, job_id, title, company_name, location, via, description, extensions, posted_at, schedule_type, remote_flag AS wfh, seen_at AS timestamp, pay_period AS salary_type, pay_amount AS salary, skill_list AS skills FROM raw_postings
