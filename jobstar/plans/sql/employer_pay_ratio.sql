WITH paid AS (SELECT row_number() OVER () AS id, * FROM fact WHERE salary_usd > 0),
compared AS (
    SELECT a.id, a.Company_Key, any_value(a.salary_usd) AS own, avg(b.salary_usd) AS market
    FROM paid a JOIN paid b ON a.JobTitle_Key = b.JobTitle_Key AND a.SeniorityLevel_Key = b.SeniorityLevel_Key
        AND a.Geo_Key = b.Geo_Key AND a.posting_year = b.posting_year AND a.Company_Key <> b.Company_Key
    GROUP BY a.id, a.Company_Key
)
SELECT Company_Key, any_value(company_name) AS company_name, count(*) AS compared, avg(own) AS own_pay, avg(market) AS market_pay, avg(own) / avg(market) AS pay_ratio
FROM compared JOIN dim_company USING (Company_Key) GROUP BY Company_Key
