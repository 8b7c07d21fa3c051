SELECT snapshot_day, country, occupation, count(*) AS job_count, avg(attach_rate) AS avg_attach_rate
FROM job_rates
WHERE snapshot_day = DATE '2023-08-21'
GROUP BY ALL
