WITH per_company AS (SELECT Company_Key, count(*) AS postings FROM fact GROUP BY Company_Key)
SELECT a.Company_Key AS company_a, b.Company_Key AS company_b, a.company_name AS name_a, b.company_name AS name_b,
       CAST(coalesce(p.postings, 0) AS BIGINT) AS postings_a, CAST(coalesce(q.postings, 0) AS BIGINT) AS postings_b
FROM dim_company a
JOIN dim_company b ON a.Company_Key < b.Company_Key AND levenshtein(a.k_company, b.k_company) <= 1
LEFT JOIN per_company p ON p.Company_Key = a.Company_Key
LEFT JOIN per_company q ON q.Company_Key = b.Company_Key
