WITH v AS (
    SELECT 'job_id' AS column_name, job_id AS value, 36 AS width FROM job_postings
    UNION ALL SELECT 'country', country, 100 FROM job_postings
    UNION ALL SELECT 'region', region, 100 FROM job_postings
    UNION ALL SELECT 'company_name', company_name, 100 FROM job_postings
    UNION ALL SELECT 'industry', industry, 100 FROM job_postings
    UNION ALL SELECT 'job_title', job_title, 100 FROM job_postings
    UNION ALL SELECT 'seniority_level', seniority_level, 30 FROM job_postings
    UNION ALL SELECT 'industry_ai_adoption_stage', industry_ai_adoption_stage, 20 FROM job_postings
    UNION ALL SELECT 'company_group', split_part(company_name, ' ', 1), 50 FROM job_postings
)
SELECT column_name, value, CAST(length(rtrim(value)) AS INTEGER) AS length, count(*) AS rows
FROM v WHERE length(rtrim(value)) > width GROUP BY ALL
