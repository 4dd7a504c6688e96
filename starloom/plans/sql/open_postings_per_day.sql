WITH sightings AS (
  SELECT job_id, seen_at FROM raw_postings
  UNION ALL SELECT job_id, timestamp FROM fact_job
  UNION ALL SELECT _id, timestamp FROM posting_store
  UNION ALL SELECT r.job_id, fetched_at FROM (SELECT fetched_at, unnest(jobs_results) AS r FROM api_responses)
), stripped AS (
  SELECT trim(job_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS job_id, CAST(seen_at AS DATE) AS day FROM sightings WHERE seen_at IS NOT NULL
), spans AS (
  SELECT min(day) AS first_day, max(day) AS last_day FROM stripped WHERE job_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') GROUP BY job_id
), days AS (
  SELECT CAST(unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT day, count(*) AS n_open, count(*) FILTER (first_day = day) AS n_first, count(*) FILTER (last_day = day) AS n_last
FROM days JOIN spans ON day BETWEEN first_day AND last_day GROUP BY day
