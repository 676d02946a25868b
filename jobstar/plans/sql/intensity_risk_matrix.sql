SELECT CASE AI_Level_Key WHEN 1 THEN 'Low' WHEN 2 THEN 'High' WHEN 3 THEN 'Medium' END AS ai_intensity_level,
       CASE JobDisp_key WHEN 1 THEN 'High Risk' WHEN 2 THEN 'Medium Risk' WHEN 3 THEN 'Low Risk' END AS ai_job_displacement_risk_level,
       count(*) AS postings, avg(CAST(salary_usd AS DOUBLE)) AS mean_salary
FROM facts
GROUP BY CUBE (1, 2)
