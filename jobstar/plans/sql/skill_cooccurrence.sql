WITH flags AS (SELECT Job_Key, COLUMNS('skill_.*') FROM fact),
long AS (UNPIVOT flags ON COLUMNS('skill_.*') INTO NAME skill VALUE flag),
names AS (SELECT * FROM (VALUES
    (1, 'Business Analysis', 'skill_business_analysis'), (2, 'Cloud Computing', 'skill_cloud_computing'),
    (3, 'Communication', 'skill_communication'), (4, 'Data Analysis', 'skill_data_analysis'),
    (5, 'Project Management', 'skill_project_management'), (6, 'Python', 'skill_python'), (7, 'Research', 'skill_research'),
    (8, 'SQL', 'skill_sql'), (9, 'Software Engineering', 'skill_software_engineering'), (10, 'Statistics', 'skill_statistics'),
    (11, 'LLMs', 'skill_llms'), (12, 'MLOps', 'skill_mlops'), (13, 'NLP', 'skill_nlp'), (14, 'Computer Vision', 'skill_computer_vision'),
    (15, 'Deep Learning', 'skill_deep_learning'), (16, 'Generative AI', 'skill_generative_ai'),
    (17, 'Machine Learning', 'skill_machine_learning'), (18, 'Reinforcement Learning', 'skill_reinforcement_learning')) t(k, name, skill)),
links AS (SELECT Job_Key, CAST(k AS BIGINT) AS k, name FROM long JOIN names USING (skill) WHERE flag = 1),
n AS (SELECT k, count(*) AS nk FROM links GROUP BY k),
total AS (SELECT count(*) AS N FROM fact)
SELECT a.k AS skill_a, b.k AS skill_b, any_value(a.name) AS name_a, any_value(b.name) AS name_b, count(*) AS both,
       count(*) / any_value(total.N) AS support,
       count(*) * any_value(total.N) / (any_value(na.nk) * any_value(nb.nk)) AS lift
FROM links a JOIN links b ON a.Job_Key = b.Job_Key AND a.k < b.k
JOIN n na ON na.k = a.k JOIN n nb ON nb.k = b.k, total
GROUP BY a.k, b.k
