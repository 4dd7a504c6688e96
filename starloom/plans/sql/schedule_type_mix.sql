SELECT schedule_type, count(*) AS n_postings, count(*) / sum(count(*)) OVER () AS share FROM fact_job GROUP BY 1
