SELECT min(p.job_id) AS job_id, count(DISTINCT p.job_id) AS spellings, count(*) AS rows, count(f.record_id) AS in_fact
FROM job_postings p LEFT JOIN facts f USING (record_id)
WHERE p.job_id IS NOT NULL
GROUP BY lower(strip_accents(rtrim(p.job_id)))
HAVING count(*) >= 2
