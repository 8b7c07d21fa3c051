SELECT CAST(seen_at AS DATE) AS snapshot_day, count(*) FILTER (good) AS stored_rows,
       count(*) FILTER (NOT good) AS quarantined_rows,
       count(DISTINCT job_id) FILTER (good) AS job_count
FROM (SELECT *, stated_hour IS NOT DISTINCT FROM date_trunc('hour', seen_at) AS good FROM snapshots)
GROUP BY 1
