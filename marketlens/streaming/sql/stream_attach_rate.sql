SELECT snapshot_day, country, occupation, count(*) AS job_count, avg(attach_rate) AS avg_attach_rate
FROM job_rates
GROUP BY ALL
