SELECT job_id, epoch AS hidden_epoch, list(DISTINCT rule_id ORDER BY rule_id) AS hiding_rule_ids
FROM hiding_causes
GROUP BY job_id, epoch
