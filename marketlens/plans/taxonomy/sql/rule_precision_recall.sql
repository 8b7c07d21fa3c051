WITH labels AS (SELECT DISTINCT job_id, unnest(occupations) AS occupation FROM job_snapshots),
counts AS (
    SELECT rule_id, occupation,
           (SELECT count(*) FROM matched_jobs m WHERE m.rule_id = r.rule_id) AS matched_jobs,
           (SELECT count(*) FROM labels l WHERE l.occupation = r.occupation) AS labelled_jobs,
           (SELECT count(*) FROM matched_jobs m JOIN labels l USING (job_id)
            WHERE m.rule_id = r.rule_id AND l.occupation = r.occupation) AS agreed_jobs
    FROM title_rules r
    WHERE word_groups IS NOT NULL AND occupation IS NOT NULL
)
SELECT *, agreed_jobs / nullif(matched_jobs, 0) AS precision_rate,
       agreed_jobs / nullif(labelled_jobs, 0) AS recall_rate
FROM counts
