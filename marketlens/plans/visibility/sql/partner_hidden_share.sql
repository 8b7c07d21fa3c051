WITH feeds AS (
    SELECT DISTINCT partner_id, nullif(unnest(list_append(feed_ids, NULL)), 50461) AS feed_id
    FROM exports
    WHERE kind = 'partner' AND partner_id IS NOT NULL
      AND CAST(exported_at AS DATE) = DATE '2025-04-23'
),
jobs AS (
    SELECT feed_id, job_id, job_id IN (SELECT job_id FROM newest_updates WHERE hides) AS hidden
    FROM snapshots
    WHERE CAST(seen_at AS DATE) = DATE '2025-04-23'
)
SELECT partner_id, count(DISTINCT feed_id) AS feed_count, count(DISTINCT job_id) AS job_count,
       count(DISTINCT job_id) FILTER (hidden) AS hidden_jobs,
       hidden_jobs / nullif(job_count, 0) AS hidden_share
FROM feeds LEFT JOIN jobs USING (feed_id)
GROUP BY partner_id
