WITH newest AS (SELECT job_id, max(epoch) AS epoch FROM job_snapshots GROUP BY job_id),
found AS (
    SELECT DISTINCT job_id, occupation
    FROM newest
    JOIN titled_snapshots USING (job_id, epoch)
    JOIN (FROM matched_titles UNION BY NAME FROM template_titles) USING (title_text)
    JOIN title_rules USING (rule_id)
    WHERE occupation <> ''
),
new_codes AS (
    SELECT job_id, occupation AS new_occupation FROM found
    WHERE NOT EXISTS (
        FROM found AS deeper
        WHERE deeper.job_id = found.job_id AND starts_with(deeper.occupation, found.occupation || '_')
    )
),
old_codes AS (
    SELECT DISTINCT * FROM (
        SELECT job_id, unnest(occupations) AS old_occupation
        FROM newest JOIN job_snapshots USING (job_id, epoch)
    )
    WHERE old_occupation <> ''
)
SELECT old_occupation, new_occupation, count(DISTINCT job_id) AS job_count,
       CAST(ifnull(sum(revenue_cents), 0) AS BIGINT) AS revenue_cents
FROM newest
LEFT JOIN old_codes USING (job_id)
LEFT JOIN new_codes USING (job_id)
LEFT JOIN job_revenue_daily USING (job_id)
GROUP BY ALL
