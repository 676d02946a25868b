SELECT record_id, column_name, value FROM (
    SELECT record_id, 'posting_year' AS column_name, CAST(posting_year AS VARCHAR) AS value FROM job_postings WHERE posting_year IS NULL OR posting_year < 2010
    UNION ALL SELECT record_id, 'ai_intensity_score', CAST(ai_intensity_score AS VARCHAR) FROM job_postings
        WHERE ai_intensity_score IS NOT NULL AND try_cast(round(ai_intensity_score, 2) AS DECIMAL(10, 2)) IS NULL
    UNION ALL SELECT record_id, 'salary_usd', CAST(salary_usd AS VARCHAR) FROM job_postings
        WHERE salary_usd IS NOT NULL AND try_cast(round(salary_usd, 0) AS INTEGER) IS NULL
    UNION ALL SELECT record_id, 'salary_change_vs_prev_year_percent', CAST(salary_change_vs_prev_year_percent AS VARCHAR) FROM job_postings
        WHERE salary_change_vs_prev_year_percent IS NOT NULL AND try_cast(round(salary_change_vs_prev_year_percent, 4) AS DECIMAL(10, 4)) IS NULL
    UNION ALL SELECT record_id, 'automation_risk_score', CAST(automation_risk_score AS VARCHAR) FROM job_postings
        WHERE automation_risk_score IS NOT NULL AND try_cast(round(automation_risk_score, 4) AS DECIMAL(10, 4)) IS NULL
)
