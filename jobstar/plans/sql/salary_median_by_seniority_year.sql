WITH ranked AS (
    SELECT SeniorityLevel_Key, posting_year, salary_usd,
           row_number() OVER (PARTITION BY SeniorityLevel_Key, posting_year ORDER BY salary_usd) AS r,
           count(*) OVER (PARTITION BY SeniorityLevel_Key, posting_year) AS n
    FROM fact WHERE salary_usd IS NOT NULL
)
SELECT r.SeniorityLevel_Key, any_value(s.seniority_level) AS seniority_level, posting_year, any_value(n) AS salaries,
       avg(CAST(salary_usd AS DOUBLE)) FILTER (WHERE r IN ((n + 1) // 2, n // 2 + 1)) AS median_salary,
       min(salary_usd) AS min_salary, max(salary_usd) AS max_salary
FROM ranked r JOIN dim_seniority_level s USING (SeniorityLevel_Key) GROUP BY r.SeniorityLevel_Key, posting_year
