-- The fact rows without dimension keys: staged rows whose lookups all match,
-- with their band keys, normalised flag and conformed measures.
SELECT
    record_id, source_file, ingested_at, job_id, posting_year,
    CAST(CASE WHEN automation_risk_score >= 0.70 THEN 1 WHEN automation_risk_score >= 0.40 THEN 2 ELSE 3 END AS BIGINT) AS JobDisp_key,
    CAST(CASE WHEN round(ai_intensity_score, 2) <= 0.20 THEN 1 WHEN round(ai_intensity_score, 2) <= 0.65 THEN 3 ELSE 2 END AS BIGINT) AS AI_Level_Key,
    CAST(CASE lower(strip_accents(rtrim(industry_ai_adoption_stage))) WHEN 'emerging' THEN 1 WHEN 'growing' THEN 2 WHEN 'mature' THEN 3 END AS BIGINT) AS IndustryAi_Key,
    CASE WHEN lower(strip_accents(rtrim(ai_mentioned))) = 'true' OR try_cast(trim(ai_mentioned) AS DOUBLE) = 1 THEN 1 ELSE 0 END AS ai_mentioned,
    try_cast(round(ai_intensity_score, 2) AS DECIMAL(10, 2)) AS ai_intensity_score,
    try_cast(round(salary_usd, 0) AS INTEGER) AS salary_usd,
    try_cast(round(salary_change_vs_prev_year_percent, 4) AS DECIMAL(10, 4)) AS salary_change_vs_prev_year_percent,
    try_cast(round(automation_risk_score, 4) AS DECIMAL(10, 4)) AS ai_job_displacement_risk_score,
    skill_business_analysis, skill_cloud_computing, skill_communication, skill_data_analysis, skill_project_management, skill_python, skill_research, skill_sql, skill_software_engineering, skill_statistics, skill_llms, skill_mlops, skill_nlp, skill_computer_vision, skill_deep_learning, skill_generative_ai, skill_machine_learning, skill_reinforcement_learning
FROM job_postings
WHERE posting_year IS NOT NULL AND country IS NOT NULL AND region IS NOT NULL AND company_name IS NOT NULL
  AND industry IS NOT NULL AND job_title IS NOT NULL AND seniority_level IS NOT NULL
  AND lower(strip_accents(rtrim(industry_ai_adoption_stage))) IN ('emerging', 'growing', 'mature')
