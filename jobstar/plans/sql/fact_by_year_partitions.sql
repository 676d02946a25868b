SELECT posting_year, count(*) AS rows, min(Job_Key) AS min_job_key, max(Job_Key) AS max_job_key FROM fact GROUP BY posting_year
