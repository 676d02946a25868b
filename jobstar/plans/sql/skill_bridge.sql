WITH flags AS (SELECT Job_Key, COLUMNS('skill_.*') FROM fact),
long AS (UNPIVOT flags ON COLUMNS('skill_.*') INTO NAME skill VALUE flag)
SELECT Job_Key, CAST(list_position(['skill_business_analysis', 'skill_cloud_computing', 'skill_communication', 'skill_data_analysis',
    'skill_project_management', 'skill_python', 'skill_research', 'skill_sql', 'skill_software_engineering', 'skill_statistics',
    'skill_llms', 'skill_mlops', 'skill_nlp', 'skill_computer_vision', 'skill_deep_learning', 'skill_generative_ai',
    'skill_machine_learning', 'skill_reinforcement_learning'], skill) AS BIGINT) AS Skill_Key
FROM long WHERE flag = 1
