SELECT * FROM (
    SELECT 'Dim_Geography' AS table_name, count(*) AS row_count, min(Geo_Key) AS min_key, max(Geo_Key) AS max_key, count(DISTINCT Geo_Key) AS distinct_keys FROM dim_geography
    UNION ALL SELECT 'Dim_Company', count(*), min(Company_Key), max(Company_Key), count(DISTINCT Company_Key) FROM dim_company
    UNION ALL SELECT 'Dim_Industry', count(*), min(Industry_Key), max(Industry_Key), count(DISTINCT Industry_Key) FROM dim_industry
    UNION ALL SELECT 'Dim_JobTitle', count(*), min(JobTitle_Key), max(JobTitle_Key), count(DISTINCT JobTitle_Key) FROM dim_job_title
    UNION ALL SELECT 'Dim_SeniorityLevel', count(*), min(SeniorityLevel_Key), max(SeniorityLevel_Key), count(DISTINCT SeniorityLevel_Key) FROM dim_seniority_level
), LATERAL (SELECT row_count = 0 OR (min_key = 1 AND max_key = distinct_keys AND distinct_keys = row_count) AS dense)
