WITH per AS (
    SELECT posting_year, JobTitle_Key, count(*) AS postings, avg(CAST(ai_job_displacement_risk_score AS DOUBLE)) AS mean_risk
    FROM fact WHERE ai_job_displacement_risk_score IS NOT NULL GROUP BY ALL HAVING count(*) >= 20
), ranked AS (
    SELECT per.*, t.job_title,
           CAST(row_number() OVER (PARTITION BY posting_year ORDER BY mean_risk DESC, t.job_title, per.JobTitle_Key) AS INTEGER) AS rank
    FROM per JOIN dim_job_title t USING (JobTitle_Key)
)
SELECT posting_year, rank, JobTitle_Key, job_title, postings, mean_risk FROM ranked WHERE rank <= 5
