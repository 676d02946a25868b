WITH ordered AS (
    SELECT *, lead(t) OVER (PARTITION BY lower(strip_accents(rtrim(job_id))) ORDER BY t, kind, rid NULLS FIRST, rec NULLS FIRST) AS valid_to
    FROM events WHERE job_id IS NOT NULL
),
versions AS (SELECT lower(strip_accents(rtrim(industry))) AS k, industry, t AS valid_from, valid_to FROM ordered WHERE op <> 'delete'),
names AS (SELECT k, min(industry) AS industry FROM versions GROUP BY k),
days AS (
    SELECT k, day, sum(started) AS started, sum(ended) AS ended FROM (
        SELECT k, CAST(valid_from AS DATE) AS day, 1 AS started, 0 AS ended FROM versions
        UNION ALL SELECT k, CAST(valid_to AS DATE), 0, 1 FROM versions WHERE valid_to IS NOT NULL
    ) GROUP BY k, day
)
SELECT n.industry, day, CAST(started AS BIGINT) AS started, CAST(ended AS BIGINT) AS ended,
       CAST(sum(started - ended) OVER (PARTITION BY d.k ORDER BY day) AS BIGINT) AS open_postings
FROM days d JOIN names n ON d.k IS NOT DISTINCT FROM n.k
