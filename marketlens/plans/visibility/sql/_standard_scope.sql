-- The rules, newest updates and partner feeds of the standard report.
live_rules AS (
    SELECT * FROM exports
    WHERE kind = 'rule' AND CAST(exported_at AS DATE) = DATE '2025-04-23'
      AND rule_id IS NOT NULL AND state = 'nowhere' AND deleted_at IS NULL
),
non_risk_rules AS (
    SELECT * FROM live_rules
    WHERE len(tag_ids) > 0 AND len([t FOR t IN tag_ids IF t <> '997']) = len(tag_ids)
      AND len([t FOR t IN tags IF t <> 'cat_risk']) = len(tags)
),
newest_updates AS (
    SELECT * FROM updates
    WHERE day BETWEEN DATE '2025-03-23' AND DATE '2025-04-23' AND feed_id <> 50461
    QUALIFY epoch = max(epoch) OVER (PARTITION BY job_id)
),
hiding_causes AS (
    SELECT * FROM (SELECT job_id, epoch, unnest(ids) AS rule_id FROM newest_updates WHERE hides)
    SEMI JOIN non_risk_rules USING (rule_id)
),
labelled_feeds AS (
    SELECT partner_id, unnest(feed_ids) AS feed_id FROM exports
    WHERE kind = 'partner' AND list_contains(partner_labels, 'jobs_platform_partner')
      AND exported_at BETWEEN TIMESTAMP '2025-03-23' AND TIMESTAMP '2025-04-23'
)
