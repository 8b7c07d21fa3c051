WITH indexed AS (
    SELECT DISTINCT CAST(date_trunc('week', seen_at) AS DATE) AS week_start, country, job_id
    FROM snapshots
),
billed AS (SELECT DISTINCT week_start, country, job_id FROM charges WHERE job_id IS NOT NULL)
SELECT ifnull(i.week_start, b.week_start) AS week_start, ifnull(i.country, b.country) AS country,
       count(i.job_id) AS indexed_jobs, count(b.job_id) AS billed_jobs,
       count(*) FILTER (i.job_id = b.job_id) AS shared_jobs, shared_jobs / count(*) AS match_rate
FROM indexed i
FULL JOIN billed b
    ON i.week_start = b.week_start AND i.job_id = b.job_id
   AND i.country IS NOT DISTINCT FROM b.country
GROUP BY 1, 2
