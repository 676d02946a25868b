WITH ordered AS (
    SELECT *, lead(t) OVER w AS valid_to
    FROM events WHERE job_id IS NOT NULL
    WINDOW w AS (PARTITION BY lower(strip_accents(rtrim(job_id))) ORDER BY t, kind, rid NULLS FIRST, rec NULLS FIRST)
)
SELECT job_id,
       CAST(row_number() OVER (PARTITION BY lower(strip_accents(rtrim(job_id))) ORDER BY t, kind, rid NULLS FIRST, rec NULLS FIRST) AS INTEGER) AS version,
       t AS valid_from, valid_to, valid_to IS NULL AS is_current, posting_year, country, region, company_name, industry, job_title, seniority_level, industry_ai_adoption_stage, ai_mentioned, ai_intensity_score, salary_usd, salary_change_vs_prev_year_percent, automation_risk_score, skill_business_analysis, skill_cloud_computing, skill_communication, skill_data_analysis, skill_project_management, skill_python, skill_research, skill_sql, skill_software_engineering, skill_statistics, skill_llms, skill_mlops, skill_nlp, skill_computer_vision, skill_deep_learning, skill_generative_ai, skill_machine_learning, skill_reinforcement_learning
FROM ordered WHERE op <> 'delete'
