WITH titles AS (
    SELECT SeniorityLevel_Key AS s, JobTitle_Key AS t, count(*) AS postings, CAST(sum(salary_usd) AS DOUBLE) / count(*) AS pay,
        CAST(sum(ai_job_displacement_risk_score) AS DOUBLE) / count(*) AS risk
    FROM fact WHERE salary_usd IS NOT NULL AND ai_job_displacement_risk_score IS NOT NULL GROUP BY ALL
),
compared AS (SELECT *, round(pay, 6) AS p, round(risk, 6) AS r FROM titles)
SELECT s AS SeniorityLevel_Key, t AS JobTitle_Key, l.seniority_level, j.job_title, postings, pay AS mean_salary, risk AS mean_risk
FROM compared a JOIN dim_seniority_level l ON l.SeniorityLevel_Key = s JOIN dim_job_title j ON j.JobTitle_Key = t
WHERE NOT EXISTS (
    FROM compared b WHERE b.s = a.s AND b.postings >= a.postings AND b.p >= a.p AND b.r <= a.r
      AND (b.postings > a.postings OR b.p > a.p OR b.r < a.r)
)
