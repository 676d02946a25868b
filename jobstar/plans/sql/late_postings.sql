SELECT posting_year, count(*) AS rows, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       CAST(max(delay) FILTER (WHERE late) AS INTEGER) AS max_delay_days
FROM (
    SELECT posting_year,
           CAST(ingested_at AS DATE) >= make_date(posting_year + 1, 1, 1) + INTERVAL 180 DAY AS late,
           date_diff('day', make_date(posting_year + 1, 1, 1), CAST(ingested_at AS DATE)) AS delay
    FROM job_postings
) GROUP BY posting_year
