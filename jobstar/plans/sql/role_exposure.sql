WITH per AS (
    SELECT JobTitle_Key, count(*) AS postings, avg(CAST(ai_job_displacement_risk_score AS DOUBLE)) AS mean_risk,
           count(*) FILTER (WHERE JobDisp_key = 1) / count(*) AS high_risk_share
    FROM fact WHERE ai_job_displacement_risk_score IS NOT NULL GROUP BY JobTitle_Key
)
SELECT per.JobTitle_Key, t.job_title, postings, mean_risk, high_risk_share, CAST(rank() OVER (ORDER BY mean_risk DESC) AS INTEGER) AS exposure_rank
FROM per JOIN dim_job_title t USING (JobTitle_Key)
