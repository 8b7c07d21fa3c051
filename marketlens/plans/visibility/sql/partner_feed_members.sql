SELECT feed_id, count(DISTINCT partner_id) AS partner_count
FROM labelled_feeds
WHERE feed_id IS NOT NULL
GROUP BY feed_id
