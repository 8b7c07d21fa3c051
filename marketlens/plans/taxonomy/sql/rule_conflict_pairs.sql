WITH claims AS (
    SELECT job_id, rule_id, occupation, count(*) OVER (PARTITION BY rule_id) AS jobs
    FROM matched_jobs JOIN title_rules USING (rule_id)
)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS shared_jobs,
       count(*) / (a.jobs + b.jobs - count(*)) AS overlap_rate
FROM claims a JOIN claims b USING (job_id)
WHERE a.rule_id < b.rule_id AND a.occupation <> b.occupation
GROUP BY a.rule_id, b.rule_id, a.jobs, b.jobs
