WITH vintages AS (SELECT DISTINCT year(t) AS vintage FROM events),
states AS (
    SELECT * FROM (
        SELECT vintage, e.* FROM vintages JOIN events e ON year(e.t) <= vintage WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY vintage, lower(strip_accents(rtrim(job_id))) ORDER BY t DESC, kind DESC, rid DESC NULLS LAST, rec DESC NULLS LAST) = 1
    ) WHERE op <> 'delete'
    UNION ALL SELECT vintage, e.* FROM vintages JOIN events e ON year(e.t) <= vintage WHERE job_id IS NULL
)
SELECT CAST(vintage AS INTEGER) AS vintage, posting_year, count(*) AS postings, avg(CAST(salary_usd AS DOUBLE)) AS mean_salary,
       avg(CAST(automation_risk_score AS DOUBLE)) AS mean_risk
FROM states WHERE posting_year IS NOT NULL GROUP BY vintage, posting_year
