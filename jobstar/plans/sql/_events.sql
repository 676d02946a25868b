-- Staged rows and de-duplicated revisions as one event table, with the order that settles ties.
SELECT job_id, posting_year, country, region, company_name, industry, job_title, seniority_level, industry_ai_adoption_stage, ai_mentioned, ai_intensity_score, salary_usd, salary_change_vs_prev_year_percent, automation_risk_score, skill_business_analysis, skill_cloud_computing, skill_communication, skill_data_analysis, skill_project_management, skill_python, skill_research, skill_sql, skill_software_engineering, skill_statistics, skill_llms, skill_mlops, skill_nlp, skill_computer_vision, skill_deep_learning, skill_generative_ai, skill_machine_learning, skill_reinforcement_learning, 'upsert' AS op, ingested_at AS t, 0 AS kind, CAST(NULL AS BIGINT) AS rid, record_id AS rec FROM job_postings
UNION ALL
SELECT job_id, posting_year, country, region, company_name, industry, job_title, seniority_level, industry_ai_adoption_stage, ai_mentioned, ai_intensity_score, salary_usd, salary_change_vs_prev_year_percent, automation_risk_score, skill_business_analysis, skill_cloud_computing, skill_communication, skill_data_analysis, skill_project_management, skill_python, skill_research, skill_sql, skill_software_engineering, skill_statistics, skill_llms, skill_mlops, skill_nlp, skill_computer_vision, skill_deep_learning, skill_generative_ai, skill_machine_learning, skill_reinforcement_learning, op, scraped_at, 1, revision_id, CAST(NULL AS BIGINT) FROM (SELECT DISTINCT ON (revision_id) * FROM posting_revisions)
