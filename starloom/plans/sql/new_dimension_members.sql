WITH validated AS (
  SELECT _file, _line, trim(CASE WHEN job_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE job_id END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS job_id, trim(CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS title, trim(CASE WHEN company_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company_name END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS company_name, trim(CASE WHEN location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE location END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS location, trim(CASE WHEN via IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE via END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS via, trim(CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS description, trim(CASE WHEN extensions IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE extensions END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS extensions, trim(CASE WHEN posted_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE posted_at END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS posted_at, trim(CASE WHEN schedule_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE schedule_type END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS schedule_type, trim(CASE WHEN remote_flag IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE remote_flag END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS wfh, seen_at AS timestamp, trim(CASE WHEN pay_period IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE pay_period END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS salary_type, CASE WHEN isnan(pay_amount) THEN NULL ELSE pay_amount END AS salary, trim(CASE WHEN skill_list IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE skill_list END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS skills
  FROM raw_postings
), flagged AS (
  SELECT *, (job_id IS NULL OR company_name IS NULL OR title IS NULL OR via IS NULL OR location IS NULL OR job_id = '') AS quarantined FROM validated
),
valid_staged AS (
  SELECT _file, _line, CASE WHEN job_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE job_id END AS job_id, CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE title END AS title, CASE WHEN company_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE company_name END AS company_name, CASE WHEN location IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE location END AS location, CASE WHEN via IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE via END AS via, CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END AS description, CASE WHEN extensions IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE extensions END AS extensions, CASE WHEN posted_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE posted_at END AS posted_at, CASE WHEN schedule_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE schedule_type END AS schedule_type, CASE WHEN wfh IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE wfh END AS wfh, timestamp, CASE WHEN salary_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE salary_type END AS salary_type, salary, CASE WHEN skills IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE skills END AS skills
  FROM flagged WHERE NOT quarantined
),
dedup AS (
  SELECT * FROM valid_staged QUALIFY row_number() OVER (PARTITION BY job_id, title, company_name, location, via, description, extensions, posted_at, schedule_type, wfh, timestamp, salary_type, salary, skills ORDER BY _file, _line) = 1
), cleaned AS (
  SELECT _file, _line, job_id, title, CASE WHEN lower(replace(company_name, 'İ', 'i' || chr(775))) IN ('-nan', 'n/a', 'nan', 'null') THEN NULL ELSE lower(replace(company_name, 'İ', 'i' || chr(775))) END AS company_name, CASE WHEN lower(replace(replace(via, 'via', ''), 'İ', 'i' || chr(775))) IN ('-nan', 'n/a', 'nan', 'null') THEN NULL ELSE lower(replace(replace(via, 'via', ''), 'İ', 'i' || chr(775))) END AS via, description, extensions, posted_at, schedule_type, wfh, timestamp, CASE salary_type WHEN 'a year' THEN 'yearly' WHEN 'an hour' THEN 'hourly' WHEN 'a month' THEN 'monthly' ELSE salary_type END AS salary_type, salary, skills, CASE WHEN lower(replace(coalesce(regexp_replace(list_extract(string_split(location, ', '), 1), '(?s)(United States).*', '\1'), 'anywhere'), 'İ', 'i' || chr(775))) IN ('-nan', 'n/a', 'nan', 'null') THEN NULL ELSE lower(replace(coalesce(regexp_replace(list_extract(string_split(location, ', '), 1), '(?s)(United States).*', '\1'), 'anywhere'), 'İ', 'i' || chr(775))) END AS city, CASE WHEN lower(replace(coalesce(list_extract(string_split(location, ', '), 2), 'anywhere'), 'İ', 'i' || chr(775))) IN ('-nan', 'n/a', 'nan', 'null') THEN NULL ELSE lower(replace(coalesce(list_extract(string_split(location, ', '), 2), 'anywhere'), 'İ', 'i' || chr(775))) END AS state
  FROM dedup
),
fresh AS (
  SELECT * FROM cleaned c WHERE c.job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_job f WHERE f.job_id = c.job_id)
)
SELECT 'company' AS dimension, (substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),1,8) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),9,4) || '-5' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),14,3) || '-' || translate(substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),18,3) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),21,12)) AS id, value FROM (SELECT DISTINCT company_name AS value FROM fresh) x WHERE NOT EXISTS (SELECT 1 FROM dim_company d WHERE d.company_name IS NOT DISTINCT FROM x.value)
UNION ALL
SELECT 'via' AS dimension, (substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),1,8) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),9,4) || '-5' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),14,3) || '-' || translate(substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),18,3) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),21,12)) AS id, value FROM (SELECT DISTINCT via AS value FROM fresh) x WHERE NOT EXISTS (SELECT 1 FROM dim_via d WHERE d.via IS NOT DISTINCT FROM x.value)
UNION ALL
SELECT 'city' AS dimension, (substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),1,8) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),9,4) || '-5' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),14,3) || '-' || translate(substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),18,3) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),21,12)) AS id, value FROM (SELECT DISTINCT city AS value FROM fresh) x WHERE NOT EXISTS (SELECT 1 FROM dim_city d WHERE d.city IS NOT DISTINCT FROM x.value)
UNION ALL
SELECT 'state' AS dimension, (substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),1,8) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),9,4) || '-5' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),14,3) || '-' || translate(substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),17,1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),18,3) || '-' || substr(sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(coalesce(value, 'nan'))),21,12)) AS id, value FROM (SELECT DISTINCT state AS value FROM fresh) x WHERE NOT EXISTS (SELECT 1 FROM dim_state d WHERE d.state IS NOT DISTINCT FROM x.value)
