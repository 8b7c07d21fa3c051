WITH newest AS (
    SELECT * FROM updates
    WHERE day <= DATE '2025-04-23'
    QUALIFY epoch = max(epoch) OVER (PARTITION BY job_id)
),
causes AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS n
    FROM (SELECT DISTINCT job_id, unnest(ids) AS rule_id FROM newest WHERE hides)
)
SELECT rule_id, count(*) AS hidden_jobs, count(*) FILTER (n = 1) AS sole_cause_jobs,
       rule_id IN (SELECT rule_id FROM live_rules) AS is_live
FROM causes
GROUP BY rule_id
