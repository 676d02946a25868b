WITH flags AS (SELECT Job_Key, ai_job_displacement_risk_score AS risk, coalesce(COLUMNS('skill_.*'), -1) FROM fact),
long AS (UNPIVOT flags ON COLUMNS('skill_.*') INTO NAME skill VALUE flag),
names AS (SELECT * FROM (VALUES
    (1, 'Business Analysis', 'skill_business_analysis'), (2, 'Cloud Computing', 'skill_cloud_computing'),
    (3, 'Communication', 'skill_communication'), (4, 'Data Analysis', 'skill_data_analysis'),
    (5, 'Project Management', 'skill_project_management'), (6, 'Python', 'skill_python'), (7, 'Research', 'skill_research'),
    (8, 'SQL', 'skill_sql'), (9, 'Software Engineering', 'skill_software_engineering'), (10, 'Statistics', 'skill_statistics'),
    (11, 'LLMs', 'skill_llms'), (12, 'MLOps', 'skill_mlops'), (13, 'NLP', 'skill_nlp'), (14, 'Computer Vision', 'skill_computer_vision'),
    (15, 'Deep Learning', 'skill_deep_learning'), (16, 'Generative AI', 'skill_generative_ai'),
    (17, 'Machine Learning', 'skill_machine_learning'), (18, 'Reinforcement Learning', 'skill_reinforcement_learning')) t(k, name, skill))
SELECT CAST(k AS BIGINT) AS Skill_Key, any_value(name) AS Skill_Name, count(*) FILTER (WHERE flag = 1) AS postings,
       avg(CAST(risk AS DOUBLE)) FILTER (WHERE flag = 1) AS mean_risk_with,
       avg(CAST(risk AS DOUBLE)) FILTER (WHERE flag <> 1) AS mean_risk_without,
       CAST(count(*) FILTER (WHERE flag = 1 AND risk >= 0.70) AS DOUBLE) / nullif(count(risk) FILTER (WHERE flag = 1), 0) AS high_risk_share_with
FROM long JOIN names USING (skill) GROUP BY k
