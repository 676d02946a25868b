SELECT p.source_file, count(*) AS rows, count(f.record_id) AS facts, count(*) - count(f.record_id) AS rejected,
       count(*) FILTER (WHERE p.job_id IS NULL) AS missing_id, min(p.ingested_at) AS first_ingested, max(p.ingested_at) AS last_ingested
FROM job_postings p LEFT JOIN facts f USING (record_id)
GROUP BY p.source_file
