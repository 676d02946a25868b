SELECT f.SeniorityLevel_Key, any_value(s.seniority_level) AS seniority_level, count(*) AS postings,
       count(*) FILTER (WHERE JobDisp_key = 1) AS high_risk, count(*) FILTER (WHERE JobDisp_key = 2) AS medium_risk,
       count(*) FILTER (WHERE JobDisp_key = 3) AS low_risk, avg(CAST(salary_usd AS DOUBLE)) AS mean_salary
FROM fact f JOIN dim_seniority_level s USING (SeniorityLevel_Key) GROUP BY f.SeniorityLevel_Key
