SELECT 'Dim_Year' AS table_name, count(DISTINCT posting_year) AS row_count FROM job_postings
UNION ALL SELECT 'Dim_Geography', count(*) FROM dim_geography
UNION ALL SELECT 'Dim_Company', count(*) FROM dim_company
UNION ALL SELECT 'Dim_Industry', count(*) FROM dim_industry
UNION ALL SELECT 'Dim_IndustryAI', 3
UNION ALL SELECT 'Dim_JobTitle', count(*) FROM dim_job_title
UNION ALL SELECT 'Dim_JobDisplacement', 3
UNION ALL SELECT 'Dim_SeniorityLevel', count(*) FROM dim_seniority_level
UNION ALL SELECT 'Dim_Skill', 18
UNION ALL SELECT 'Dim_AI_Level', 3
UNION ALL SELECT 'Fact_JobPosting', count(*) FROM fact
UNION ALL SELECT 'Bridge_Skill_JobPosting', count(*) FROM (UNPIVOT (SELECT Job_Key, COLUMNS('skill_.*') FROM fact) ON COLUMNS('skill_.*') INTO NAME s VALUE flag) WHERE flag = 1
