WITH ranked AS (
    SELECT JobTitle_Key, salary_usd, row_number() OVER (PARTITION BY JobTitle_Key ORDER BY salary_usd) AS r,
           count(*) OVER (PARTITION BY JobTitle_Key) AS n
    FROM fact WHERE salary_usd IS NOT NULL
), q AS (
    SELECT JobTitle_Key,
           any_value(salary_usd) FILTER (WHERE r = greatest(1, CAST(ceil(0.25 * n) AS BIGINT))) AS q1,
           any_value(salary_usd) FILTER (WHERE r = greatest(1, CAST(ceil(0.75 * n) AS BIGINT))) AS q3
    FROM ranked GROUP BY JobTitle_Key
)
SELECT f.Job_Key, f.job_id, t.job_title, f.salary_usd, q.q1, q.q3,
       CASE WHEN f.salary_usd < q.q1 THEN 'low' ELSE 'high' END AS side
FROM fact f JOIN q USING (JobTitle_Key) JOIN dim_job_title t USING (JobTitle_Key)
WHERE f.salary_usd < q.q1 - 3 * (q.q3 - q.q1) OR f.salary_usd > q.q3 + 3 * (q.q3 - q.q1)
