WITH moments AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY epoch)
              - row_number() OVER (PARTITION BY job_id, is_hidden ORDER BY epoch) AS run
    FROM (SELECT job_id, epoch, bool_or(hides) AS is_hidden FROM updates GROUP BY ALL)
)
SELECT job_id, min(epoch) AS start_epoch,
       lead(min(epoch)) OVER (PARTITION BY job_id ORDER BY min(epoch)) AS end_epoch,
       is_hidden, count(*) AS moment_count
FROM moments
GROUP BY job_id, is_hidden, run
