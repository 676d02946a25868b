WITH titles AS (  -- Titles at risk with the five most similar titles of a lower risk band.
    SELECT JobTitle_Key AS k, CAST(sum(ai_job_displacement_risk_score) AS DOUBLE) / count(ai_job_displacement_risk_score) AS risk,
        [avg(CASE WHEN skill_business_analysis = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_cloud_computing = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_communication = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_data_analysis = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_project_management = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_python = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_research = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_sql = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_software_engineering = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_statistics = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_llms = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_mlops = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_nlp = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_computer_vision = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_deep_learning = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_generative_ai = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_machine_learning = 1 THEN 1.0 ELSE 0.0 END),
        avg(CASE WHEN skill_reinforcement_learning = 1 THEN 1.0 ELSE 0.0 END)] AS skills
    FROM fact GROUP BY JobTitle_Key HAVING count(ai_job_displacement_risk_score) >= 20
),
banded AS (SELECT *, CASE WHEN risk >= 0.70 THEN 2 WHEN risk >= 0.40 THEN 1 ELSE 0 END AS band FROM titles),
near AS (
    SELECT a.k AS from_key, b.k AS to_key, a.risk AS from_risk, b.risk AS to_risk,
        round(coalesce(list_cosine_similarity(a.skills, b.skills), 0), 6) AS similarity,
        [round(x[1] - x[2], 6) FOR x IN list_zip(b.skills, a.skills)] AS rises
    FROM banded a JOIN banded b ON b.band < a.band
)
SELECT n.from_key, n.rank, f.job_title AS from_title, n.from_risk, n.to_key, t.job_title AS to_title, n.to_risk, n.similarity, s.Skill_Name AS skill_to_add
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY from_key ORDER BY similarity DESC, to_key) AS INTEGER) AS rank FROM near) n
JOIN dim_job_title f ON f.JobTitle_Key = n.from_key
JOIN dim_job_title t ON t.JobTitle_Key = n.to_key
LEFT JOIN (SELECT unnest(range(1, 19)) AS Skill_Key, unnest(['Business Analysis', 'Cloud Computing', 'Communication', 'Data Analysis',
    'Project Management', 'Python', 'Research', 'SQL', 'Software Engineering', 'Statistics', 'LLMs', 'MLOps', 'NLP', 'Computer Vision',
    'Deep Learning', 'Generative AI', 'Machine Learning', 'Reinforcement Learning']) AS Skill_Name) s
  ON list_max(rises) > 0 AND s.Skill_Key = list_position(rises, list_max(rises))
WHERE n.rank <= 5
