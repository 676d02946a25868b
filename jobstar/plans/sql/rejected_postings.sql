SELECT record_id, job_id, failed FROM (
    SELECT record_id, job_id, list_filter([
        CASE WHEN posting_year IS NULL THEN 'year' END,
        CASE WHEN country IS NULL OR region IS NULL THEN 'geography' END,
        CASE WHEN company_name IS NULL THEN 'company' END,
        CASE WHEN industry IS NULL THEN 'industry' END,
        CASE WHEN job_title IS NULL THEN 'job_title' END,
        CASE WHEN seniority_level IS NULL THEN 'seniority' END,
        CASE WHEN lower(strip_accents(rtrim(industry_ai_adoption_stage))) IN ('emerging', 'growing', 'mature') THEN NULL ELSE 'stage' END
    ], lambda x: x IS NOT NULL) AS failed
    FROM job_postings
) WHERE len(failed) > 0
