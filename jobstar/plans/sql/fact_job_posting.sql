SELECT Job_Key, JobDisp_key, AI_Level_Key, IndustryAi_Key, SeniorityLevel_Key, JobTitle_Key, Industry_Key, Company_Key, Geo_Key, Year_Key,
       job_id, posting_year, ai_mentioned, ai_intensity_score, salary_usd, salary_change_vs_prev_year_percent, ai_job_displacement_risk_score
FROM fact
