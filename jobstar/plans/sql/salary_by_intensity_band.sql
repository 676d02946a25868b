WITH ranked AS (
    SELECT AI_Level_Key, salary_usd,
           row_number() OVER (PARTITION BY AI_Level_Key ORDER BY salary_usd) AS r,
           count(*) OVER (PARTITION BY AI_Level_Key) AS n
    FROM facts WHERE salary_usd IS NOT NULL
), med AS (
    SELECT AI_Level_Key, salary_usd AS median_salary FROM ranked WHERE r = greatest(1, CAST(ceil(n * 0.5) AS BIGINT))
)
SELECT f.AI_Level_Key, CASE f.AI_Level_Key WHEN 1 THEN 'Low' WHEN 2 THEN 'High' ELSE 'Medium' END AS ai_intensity_level,
       count(*) AS postings, count(f.salary_usd) AS with_salary, avg(CAST(f.salary_usd AS DOUBLE)) AS mean_salary,
       any_value(m.median_salary) AS median_salary
FROM facts f LEFT JOIN med m USING (AI_Level_Key)
GROUP BY f.AI_Level_Key
