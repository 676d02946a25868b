WITH s AS (SELECT * FROM (VALUES
    (1, 'Business Analysis', 'Core', 'skill_business_analysis'), (2, 'Cloud Computing', 'Core', 'skill_cloud_computing'),
    (3, 'Communication', 'Core', 'skill_communication'), (4, 'Data Analysis', 'Core', 'skill_data_analysis'),
    (5, 'Project Management', 'Core', 'skill_project_management'), (6, 'Python', 'Core', 'skill_python'),
    (7, 'Research', 'Core', 'skill_research'), (8, 'SQL', 'Core', 'skill_sql'),
    (9, 'Software Engineering', 'Core', 'skill_software_engineering'), (10, 'Statistics', 'Core', 'skill_statistics'),
    (11, 'LLMs', 'AI', 'skill_llms'), (12, 'MLOps', 'AI', 'skill_mlops'), (13, 'NLP', 'AI', 'skill_nlp'),
    (14, 'Computer Vision', 'AI', 'skill_computer_vision'), (15, 'Deep Learning', 'AI', 'skill_deep_learning'),
    (16, 'Generative AI', 'AI', 'skill_generative_ai'), (17, 'Machine Learning', 'AI', 'skill_machine_learning'),
    (18, 'Reinforcement Learning', 'AI', 'skill_reinforcement_learning')) t(Skill_Key, Skill_Name, Skill_Type, skill)),
paid AS (SELECT record_id, salary_usd, coalesce(COLUMNS('skill_.*'), -1) FROM facts WHERE salary_usd IS NOT NULL),
long AS (UNPIVOT paid ON COLUMNS('skill_.*') INTO NAME skill VALUE flag),
agg AS (
    SELECT skill, count(*) FILTER (WHERE flag = 1) AS with_skill,
           avg(CAST(salary_usd AS DOUBLE)) FILTER (WHERE flag = 1) AS mean_with,
           avg(CAST(salary_usd AS DOUBLE)) FILTER (WHERE flag IS DISTINCT FROM 1) AS mean_without
    FROM long GROUP BY skill
)
SELECT CAST(s.Skill_Key AS BIGINT) AS Skill_Key, s.Skill_Name, s.Skill_Type, coalesce(a.with_skill, 0) AS with_skill,
       a.mean_with, a.mean_without, a.mean_with / a.mean_without - 1 AS premium
FROM s LEFT JOIN agg a USING (skill)
