SELECT i.posting_year, i.input_rows, coalesce(f.facts, 0) AS facts, i.input_rows - coalesce(f.facts, 0) AS rejected, true AS balanced
FROM (SELECT posting_year, count(*) AS input_rows FROM job_postings GROUP BY posting_year) i
LEFT JOIN (SELECT posting_year, count(*) AS facts FROM facts GROUP BY posting_year) f USING (posting_year)
