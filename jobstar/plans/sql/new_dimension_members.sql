WITH one AS (
    SELECT 'company' AS dimension, lower(strip_accents(rtrim(company_name))) AS k, company_name AS member, ingested_at, record_id FROM job_postings WHERE company_name IS NOT NULL
    UNION ALL SELECT 'job_title', lower(strip_accents(rtrim(job_title))), job_title, ingested_at, record_id FROM job_postings WHERE job_title IS NOT NULL
    UNION ALL SELECT 'industry', lower(strip_accents(rtrim(industry))), industry, ingested_at, record_id FROM job_postings WHERE industry IS NOT NULL
    UNION ALL SELECT 'seniority', lower(strip_accents(rtrim(seniority_level))), seniority_level, ingested_at, record_id FROM job_postings WHERE seniority_level IS NOT NULL
), single AS (
    SELECT dimension, min(member) AS member, min(ingested_at) AS first_seen, arg_min(record_id, (ingested_at, record_id)) AS first_record_id, count(*) AS postings
    FROM one GROUP BY dimension, k
), geo AS (
    SELECT 'geography' AS dimension, min(country) || ' / ' || min(region) AS member, min(ingested_at) AS first_seen,
           arg_min(record_id, (ingested_at, record_id)) AS first_record_id, count(*) AS postings
    FROM job_postings WHERE country IS NOT NULL AND region IS NOT NULL
    GROUP BY lower(strip_accents(rtrim(country))), lower(strip_accents(rtrim(region)))
)
SELECT * FROM single UNION ALL SELECT * FROM geo
