WITH live AS (
    SELECT * FROM (
        SELECT * FROM events WHERE job_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(rtrim(job_id))) ORDER BY t DESC, kind DESC, rid DESC NULLS LAST, rec DESC NULLS LAST) = 1
    ) WHERE op <> 'delete'
    UNION ALL SELECT * FROM events WHERE job_id IS NULL
)
SELECT posting_year, min(industry) AS industry, count(*) AS postings,
       count(*) FILTER (WHERE lower(strip_accents(rtrim(ai_mentioned))) = 'true' OR try_cast(trim(ai_mentioned) AS DOUBLE) = 1) AS mentioned,
       count(*) FILTER (WHERE automation_risk_score >= 0.70) AS high_risk, avg(CAST(salary_usd AS DOUBLE)) AS mean_salary
FROM live GROUP BY posting_year, lower(strip_accents(rtrim(industry)))
