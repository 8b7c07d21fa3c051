WITH posted AS (
    SELECT week_start, occupation, country, count(*) AS jobs, avg(rate) AS avg_attach_rate
    FROM (
        SELECT CAST(date_trunc('week', snapshot_day) AS DATE) AS week_start, occupation, country,
               job_id, round(sum(classes_attached / classes_defined), 4) AS rate
        FROM new_jobs
        WHERE classes_defined > 0 AND country <> '' AND occupation <> ''
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT week_start, occupation, country, revenue_cents, ifnull(job_count, 0) AS billed_jobs,
       revenue_per_job, ifnull(jobs, 0) AS new_jobs, avg_attach_rate
FROM weekly_revenue FULL JOIN posted USING (week_start, occupation, country)
