SELECT c.day AS revenue_day, country,
       CAST(ifnull(sum(c.revenue_cents), 0) AS BIGINT) AS revenue_cents,
       CAST(ifnull(sum(c.revenue_cents) FILTER (hidden), 0) AS BIGINT) AS hidden_revenue_cents,
       count(DISTINCT c.job_id) FILTER (hidden) AS hidden_jobs
FROM (SELECT *, CAST(epoch(day) AS BIGINT) AS midnight FROM charges) c
ASOF LEFT JOIN (SELECT job_id, epoch, bool_or(hides) AS hidden FROM updates GROUP BY ALL) u
    ON c.job_id = u.job_id AND c.midnight > u.epoch
GROUP BY 1, 2
