WITH days AS (
    SELECT rule_id, CAST(exported_at AS DATE) AS day,
           count(*) FILTER (state = 'nowhere' AND deleted_at IS NULL) > 0 AS hiding,
           list_sort(list_distinct(flatten(list(ifnull(tags, []))))) AS tags
    FROM exports
    WHERE kind = 'rule' AND rule_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT now.rule_id, now.day AS change_day, ago.hiding AS was_hiding, now.hiding AS is_hiding,
       [t FOR t IN now.tags IF NOT list_contains(ago.tags, t)] AS added_tags,
       [t FOR t IN ago.tags IF NOT list_contains(now.tags, t)] AS removed_tags
FROM days now ASOF JOIN days ago ON now.rule_id = ago.rule_id AND now.day > ago.day
WHERE now.hiding <> ago.hiding OR now.tags <> ago.tags
