SELECT CAST(ingested_at AS DATE) AS day, count(*) AS postings,
       count(*) FILTER (WHERE lower(strip_accents(rtrim(ai_mentioned))) = 'true' OR try_cast(trim(ai_mentioned) AS DOUBLE) = 1) AS ai_flagged,
       count(*) FILTER (WHERE job_id IS NULL) AS missing_id,
       count(*) FILTER (WHERE CAST(ingested_at AS DATE) >= make_date(posting_year + 1, 1, 1) + INTERVAL 180 DAY) AS late
FROM job_postings GROUP BY 1
