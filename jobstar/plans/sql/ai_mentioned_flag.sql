SELECT record_id, ai_mentioned,
       CASE WHEN lower(strip_accents(rtrim(ai_mentioned))) = 'true' OR try_cast(trim(ai_mentioned) AS DOUBLE) = 1 THEN 1 ELSE 0 END AS flag
FROM job_postings
