SELECT feed_id, count(*) AS job_count, count(*) FILTER (hidden) AS hidden_jobs
FROM (
    SELECT min(feed_id) AS feed_id, bool_or(hides) AS hidden
    FROM (
        SELECT * FROM updates
        WHERE feed_id <> 50461
        QUALIFY epoch = max(epoch) OVER (PARTITION BY job_id)
    )
    GROUP BY job_id
)
GROUP BY feed_id
