SELECT arg_min(record_id, (ingested_at, record_id)) AS record_id, arg_min(job_id, (ingested_at, record_id)) AS job_id,
       min(ingested_at) AS first_seen, count(*) AS copies
FROM job_postings WHERE job_id IS NOT NULL
GROUP BY lower(strip_accents(rtrim(job_id)))
