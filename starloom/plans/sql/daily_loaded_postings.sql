SELECT CAST(timestamp AS DATE) AS day, count(*) AS n_postings, sum(count(*)) OVER (ORDER BY CAST(timestamp AS DATE)) AS cumulative FROM fact_job WHERE timestamp IS NOT NULL GROUP BY 1
