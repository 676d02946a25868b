SELECT c.company_group, count(DISTINCT f.Company_Key) AS companies, count(*) AS postings,
       avg(CAST(salary_usd AS DOUBLE)) AS mean_salary, avg(ai_mentioned) AS ai_mentioned_share
FROM fact f JOIN dim_company c USING (Company_Key) GROUP BY c.company_group
