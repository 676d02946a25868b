SELECT f.Geo_Key, any_value(g.country) AS country, any_value(g.region) AS region, count(*) AS postings,
       avg(CAST(ai_job_displacement_risk_score AS DOUBLE)) AS mean_risk, count(*) FILTER (WHERE JobDisp_key = 1) / count(*) AS high_risk_share,
       avg(CAST(salary_usd AS DOUBLE)) AS mean_salary
FROM fact f JOIN dim_geography g USING (Geo_Key) GROUP BY f.Geo_Key
