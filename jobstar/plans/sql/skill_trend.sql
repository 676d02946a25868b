WITH years AS (SELECT posting_year, count(*) AS total FROM facts GROUP BY posting_year),
links AS (
    SELECT posting_year, skill, count(*) AS postings FROM (UNPIVOT (SELECT posting_year, COLUMNS('skill_.*') FROM facts) ON COLUMNS('skill_.*') INTO NAME skill VALUE flag)
    WHERE flag = 1 GROUP BY posting_year, skill
),
skills AS (SELECT * FROM (VALUES
    (1, 'Business Analysis', 'Core', 'skill_business_analysis'), (2, 'Cloud Computing', 'Core', 'skill_cloud_computing'),
    (3, 'Communication', 'Core', 'skill_communication'), (4, 'Data Analysis', 'Core', 'skill_data_analysis'),
    (5, 'Project Management', 'Core', 'skill_project_management'), (6, 'Python', 'Core', 'skill_python'),
    (7, 'Research', 'Core', 'skill_research'), (8, 'SQL', 'Core', 'skill_sql'),
    (9, 'Software Engineering', 'Core', 'skill_software_engineering'), (10, 'Statistics', 'Core', 'skill_statistics'),
    (11, 'LLMs', 'AI', 'skill_llms'), (12, 'MLOps', 'AI', 'skill_mlops'), (13, 'NLP', 'AI', 'skill_nlp'),
    (14, 'Computer Vision', 'AI', 'skill_computer_vision'), (15, 'Deep Learning', 'AI', 'skill_deep_learning'),
    (16, 'Generative AI', 'AI', 'skill_generative_ai'), (17, 'Machine Learning', 'AI', 'skill_machine_learning'),
    (18, 'Reinforcement Learning', 'AI', 'skill_reinforcement_learning')) t(Skill_Key, Skill_Name, Skill_Type, skill)),
grid AS (
    SELECT CAST(s.Skill_Key AS BIGINT) AS Skill_Key, s.Skill_Name, s.Skill_Type, y.posting_year,
           coalesce(l.postings, 0) AS postings, coalesce(l.postings, 0) / y.total AS share
    FROM skills s JOIN years y ON true LEFT JOIN links l ON l.skill = s.skill AND l.posting_year = y.posting_year
)
SELECT *, share - lag(share) OVER (PARTITION BY Skill_Key ORDER BY posting_year) AS share_change FROM grid
