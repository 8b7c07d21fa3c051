SELECT snapshot_day, country, occupation, count(*) AS job_count, avg(rate) AS avg_attach_rate
FROM (
    SELECT snapshot_day, country, occupation, job_id,
           avg(classes_attached / greatest(classes_defined, 1)) AS rate
    FROM new_jobs
    WHERE on_dashboard AND classes_defined >= 0 AND len(occupations) = 1 AND occupation <> ''
    GROUP BY ALL
)
GROUP BY ALL
