SELECT record_id, i AS ai_intensity_score, s AS salary_usd, c AS salary_change_vs_prev_year_percent, r AS ai_job_displacement_risk_score,
       (ai_intensity_score IS NULL OR i IS NOT NULL) AND (salary_usd IS NULL OR s IS NOT NULL)
       AND (salary_change_vs_prev_year_percent IS NULL OR c IS NOT NULL) AND (automation_risk_score IS NULL OR r IS NOT NULL) AS fits
FROM (
    SELECT *, try_cast(round(ai_intensity_score, 2) AS DECIMAL(10, 2)) AS i, try_cast(round(salary_usd, 0) AS INTEGER) AS s,
           try_cast(round(salary_change_vs_prev_year_percent, 4) AS DECIMAL(10, 4)) AS c,
           try_cast(round(automation_risk_score, 4) AS DECIMAL(10, 4)) AS r
    FROM job_postings
)
