SELECT f.Industry_Key, f.IndustryAi_Key, any_value(i.industry) AS industry,
       CASE f.IndustryAi_Key WHEN 1 THEN 'Emerging' WHEN 2 THEN 'Growing' WHEN 3 THEN 'Mature' END AS industry_ai_adoption_stage,
       count(*) AS postings, avg(CAST(ai_intensity_score AS DOUBLE)) AS mean_intensity,
       count(*) FILTER (WHERE AI_Level_Key = 2) / count(*) AS high_share
FROM fact f JOIN dim_industry i USING (Industry_Key) GROUP BY f.Industry_Key, f.IndustryAi_Key
