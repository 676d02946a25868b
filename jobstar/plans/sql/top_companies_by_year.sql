WITH per AS (
    SELECT posting_year, Company_Key, count(*) AS postings FROM fact GROUP BY ALL
), ranked AS (
    SELECT per.*, c.company_name, CAST(row_number() OVER (PARTITION BY posting_year ORDER BY postings DESC, c.company_name, per.Company_Key) AS INTEGER) AS rank,
           postings / sum(postings) OVER (PARTITION BY posting_year) AS share
    FROM per JOIN dim_company c USING (Company_Key)
)
SELECT posting_year, rank, Company_Key, company_name, postings, share FROM ranked WHERE rank <= 10
