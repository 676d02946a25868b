SELECT JobDisp_key, posting_year,
       CASE JobDisp_key WHEN 1 THEN 'High Risk' WHEN 2 THEN 'Medium Risk' ELSE 'Low Risk' END AS ai_job_displacement_risk_level,
       count(*) AS postings, avg(CAST(salary_change_vs_prev_year_percent AS DOUBLE)) AS mean_change,
       count(*) FILTER (WHERE salary_change_vs_prev_year_percent < 0) / count(*) AS negative_share
FROM facts GROUP BY JobDisp_key, posting_year
