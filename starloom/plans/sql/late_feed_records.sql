WITH r AS (SELECT _file, _line, job_id, seen_at, CAST(regexp_extract(_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)::TIMESTAMP AS d FROM raw_postings)
SELECT _file, _line, job_id, seen_at, CAST(floor(epoch_us(d - seen_at) / 86400000000) AS INTEGER) AS lag_days FROM r WHERE seen_at IS NOT NULL AND d - seen_at > INTERVAL 7 DAYS
