WITH RECURSIVE feeds AS (
    SELECT DISTINCT partner_id, nullif(unnest(list_append(feed_ids, NULL)), 50461) AS feed_id
    FROM exports
    WHERE kind = 'partner' AND partner_id IS NOT NULL
),
reach (partner_id, reached) AS (
    SELECT partner_id, partner_id FROM feeds
    UNION
    SELECT reach.partner_id, there.partner_id
    FROM reach JOIN feeds here ON here.partner_id = reached JOIN feeds there USING (feed_id)
)
SELECT network_id, list(DISTINCT partner_id ORDER BY partner_id) AS partner_ids,
       count(DISTINCT feed_id) AS feed_count, count(DISTINCT job_id) AS job_count
FROM (SELECT partner_id, min(reached) AS network_id FROM reach GROUP BY partner_id)
JOIN feeds USING (partner_id)
LEFT JOIN job_snapshots USING (feed_id)
GROUP BY network_id
