SELECT DISTINCT job_id, occupation
FROM matched_jobs JOIN title_rules USING (rule_id)
WHERE occupation IS NOT NULL
