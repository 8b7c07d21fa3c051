SELECT job_id, rule_id, min(epoch) AS first_epoch
FROM template_titles JOIN titled_snapshots USING (title_text)
GROUP BY ALL
