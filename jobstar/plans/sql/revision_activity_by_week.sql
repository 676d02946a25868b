WITH r AS (SELECT DISTINCT ON (revision_id) * FROM posting_revisions)
SELECT CAST(date_trunc('week', scraped_at) AS DATE) AS week_start,
       count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(DISTINCT lower(strip_accents(rtrim(job_id)))) AS postings_touched
FROM r GROUP BY 1
