SELECT f.JobTitle_Key, any_value(t.job_title) AS job_title, count(*) AS postings,
       count(*) FILTER (WHERE AI_Level_Key IN (2, 3) AND JobDisp_key <> 1) AS augmented,
       count(*) FILTER (WHERE AI_Level_Key IN (2, 3) AND JobDisp_key <> 1) / count(*) AS augmented_share
FROM fact f JOIN dim_job_title t USING (JobTitle_Key)
WHERE ai_intensity_score IS NOT NULL AND ai_job_displacement_risk_score IS NOT NULL
GROUP BY f.JobTitle_Key
