-- Shared definitions: the ranked dimensions and the keyed fact. Text keys are the
-- value without trailing spaces, accents or case; they sort under ICU order, NULL first.
staged AS (
    SELECT *,
        lower(strip_accents(rtrim(country))) AS k_country, lower(strip_accents(rtrim(region))) AS k_region,
        lower(strip_accents(rtrim(company_name))) AS k_company, lower(strip_accents(rtrim(industry))) AS k_industry,
        lower(strip_accents(rtrim(job_title))) AS k_title, lower(strip_accents(rtrim(seniority_level))) AS k_seniority
    FROM job_postings
),
dim_geography AS (
    SELECT CAST(row_number() OVER (ORDER BY k_country COLLATE en NULLS FIRST, k_region COLLATE en NULLS FIRST) AS BIGINT) AS Geo_Key, *
    FROM (SELECT k_country, k_region, first(country ORDER BY country, region) AS country, first(region ORDER BY country, region) AS region
          FROM staged GROUP BY k_country, k_region)
),
dim_company AS (
    SELECT CAST(row_number() OVER (ORDER BY k_company COLLATE en NULLS FIRST) AS BIGINT) AS Company_Key, *, split_part(company_name, ' ', 1) AS company_group
    FROM (SELECT k_company, min(company_name) AS company_name FROM staged GROUP BY k_company)
),
dim_industry AS (
    SELECT CAST(row_number() OVER (ORDER BY k_industry COLLATE en NULLS FIRST) AS BIGINT) AS Industry_Key, *
    FROM (SELECT k_industry, min(industry) AS industry FROM staged GROUP BY k_industry)
),
dim_job_title AS (
    SELECT CAST(row_number() OVER (ORDER BY k_title COLLATE en NULLS FIRST) AS BIGINT) AS JobTitle_Key, *
    FROM (SELECT k_title, min(job_title) AS job_title FROM staged GROUP BY k_title)
),
dim_seniority_level AS (
    SELECT CAST(row_number() OVER (ORDER BY k_seniority COLLATE en NULLS FIRST) AS BIGINT) AS SeniorityLevel_Key, *
    FROM (SELECT k_seniority, min(seniority_level) AS seniority_level FROM staged GROUP BY k_seniority)
),
keyed AS (
    SELECT f.*, g.Geo_Key, c.Company_Key, i.Industry_Key, t.JobTitle_Key, s.SeniorityLevel_Key,
           CAST(f.posting_year - 2010 AS BIGINT) AS Year_Key
    FROM facts f
    JOIN staged p USING (record_id)
    JOIN dim_geography g ON g.k_country = p.k_country AND g.k_region = p.k_region
    JOIN dim_company c ON c.k_company = p.k_company
    JOIN dim_industry i ON i.k_industry = p.k_industry
    JOIN dim_job_title t ON t.k_title = p.k_title
    JOIN dim_seniority_level s ON s.k_seniority = p.k_seniority
),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY job_id NULLS FIRST, JobDisp_key, AI_Level_Key, IndustryAi_Key, SeniorityLevel_Key,
               JobTitle_Key, Industry_Key, Company_Key, Geo_Key, Year_Key, posting_year, ai_mentioned,
               ai_intensity_score NULLS FIRST, salary_usd NULLS FIRST, salary_change_vs_prev_year_percent NULLS FIRST,
               ai_job_displacement_risk_score NULLS FIRST, record_id) AS BIGINT) AS Job_Key, *
    FROM keyed
)
