SELECT snapshot_day, country, occupation, count(*) AS job_count,
       CAST(sum(classes_attached) AS BIGINT) AS attribute_count,
       avg(classes_attached) AS avg_attribute_count,
       CAST(sum(classes_defined) AS BIGINT) AS defined_attribute_count,
       avg(attach_rate) AS avg_attach_rate
FROM (
    SELECT DISTINCT ON (snapshot_day, country, occupation, job_id) *
    FROM rated_rows
    ORDER BY stated_hour DESC, classes_attached DESC, classes_defined DESC
)
JOIN job_rates USING (snapshot_day, country, occupation, job_id)
GROUP BY ALL
