SELECT response_id, CAST(pos - 1 AS INTEGER) AS pos, fetched_at, e.job_id, e.title, e.company_name, e.location, e.via, e.description, e.extensions, e.detected_extensions.posted_at AS posted_at, e.detected_extensions.schedule_type AS schedule_type FROM (SELECT response_id, fetched_at, unnest(jobs_results) AS e, generate_subscripts(jobs_results, 1) AS pos FROM api_responses)
