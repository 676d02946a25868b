WITH long AS (
    UNPIVOT (SELECT country, region, company_name, industry, job_title, seniority_level, industry_ai_adoption_stage FROM job_postings)
    ON country, region, company_name, industry, job_title, seniority_level, industry_ai_adoption_stage INTO NAME column_name VALUE spelling
), exact AS (
    SELECT column_name, spelling, lower(strip_accents(rtrim(spelling))) AS k, count(*) AS rows FROM long GROUP BY ALL
)
SELECT column_name, min(spelling) OVER (PARTITION BY column_name, k) AS canonical, spelling, rows
FROM exact QUALIFY count(*) OVER (PARTITION BY column_name, k) >= 2
