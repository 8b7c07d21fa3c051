SELECT *, CASE WHEN original_rate IS NULL THEN 'ported_only'
               WHEN ported_rate IS NULL THEN 'original_only'
               WHEN abs(ported_rate - original_rate) < 0.00005 THEN 'equal'
               ELSE 'different' END AS outcome
FROM (
    SELECT snapshot_day, country, occupation, job_id,
           sum(classes_attached / classes_defined) AS ported_rate
    FROM rated_rows
    GROUP BY ALL
)
FULL JOIN (
    SELECT snapshot_day, country, occupation, job_id,
           avg(classes_attached / greatest(classes_defined, 1)) AS original_rate
    FROM new_jobs
    WHERE on_dashboard AND classes_defined >= 0 AND len(occupations) = 1 AND occupation <> ''
    GROUP BY ALL
) USING (snapshot_day, country, occupation, job_id)
