WITH scored AS (SELECT posting_year AS y, JobTitle_Key AS t, CAST(ai_job_displacement_risk_score AS DOUBLE) AS risk FROM fact WHERE ai_job_displacement_risk_score IS NOT NULL),
years AS (SELECT y, lag(y) OVER (ORDER BY y) AS p, count(*) AS n, avg(risk) AS m, avg(risk) - lag(avg(risk)) OVER (ORDER BY y) AS change FROM scored GROUP BY y),
titles AS (SELECT y, t, count(*) / any_value(n) AS share, avg(risk) AS risk FROM scored JOIN years USING (y) GROUP BY y, t),
pairs AS (
    SELECT years.y, a.share AS s1, a.risk AS r1, b.share AS s0, b.risk AS r0
    FROM years CROSS JOIN (SELECT DISTINCT t FROM titles) AS every
    LEFT JOIN titles a ON a.y = years.y AND a.t = every.t
    LEFT JOIN titles b ON b.y = years.p AND b.t = every.t
)
SELECT y AS posting_year, any_value(p) AS previous_year, any_value(m) AS mean_risk, any_value(change) AS change,
       sum(coalesce((r1 - r0) * (s0 + s1) / 2, 0)) AS within_titles,
       sum(CASE WHEN s0 IS NULL THEN coalesce(s1 * r1, 0) WHEN s1 IS NULL THEN -s0 * r0 ELSE (s1 - s0) * (r0 + r1) / 2 END) AS between_titles
FROM pairs JOIN years USING (y) WHERE p IS NOT NULL GROUP BY y
