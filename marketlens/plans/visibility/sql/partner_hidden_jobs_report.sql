SELECT country_group, if(grouping(kind) = 1, 'SUBTOTAL', kind) AS feed_type,
       grouping(kind) = 1 AS is_subtotal, count(DISTINCT job_id) AS job_count
FROM (
    SELECT job_id, feed_type AS kind, if(country IN ('US', 'JP'), country, 'RoW') AS country_group
    FROM snapshots SEMI JOIN hiding_causes USING (job_id) SEMI JOIN labelled_feeds USING (feed_id)
    WHERE CAST(seen_at AS DATE) = DATE '2025-04-23' AND feed_id <> 50461
)
GROUP BY country_group, ROLLUP (kind)
