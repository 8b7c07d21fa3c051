WITH calendar AS (SELECT DATE '2025-03-22' + CAST(n AS INTEGER) AS report_day FROM range(33) t (n)),
job_days AS (
    SELECT report_day, job_id,
           ifnull(max(epoch) FILTER (hides) = max(epoch), false) AS hidden
    FROM calendar JOIN updates ON day <= report_day
    GROUP BY report_day, job_id
),
compared AS (
    SELECT *, lag(hidden, 1, false) OVER (PARTITION BY job_id ORDER BY report_day) AS was_hidden
    FROM job_days
)
SELECT report_day, count(job_id) AS known_jobs, count(*) FILTER (hidden) AS hidden_jobs,
       count(*) FILTER (hidden AND NOT was_hidden) AS newly_hidden,
       count(*) FILTER (was_hidden AND NOT hidden) AS restored
FROM calendar LEFT JOIN compared USING (report_day)
WHERE report_day >= DATE '2025-03-23'
GROUP BY report_day
