SELECT country,
       CAST(row_number() OVER (PARTITION BY country ORDER BY job_count DESC, title_text) AS INTEGER)
           AS title_rank,
       title_text, job_count
FROM (
    SELECT country, title_text, count(DISTINCT job_id) AS job_count
    FROM titled_snapshots ANTI JOIN matched_titles USING (title_text)
    GROUP BY ALL
)
QUALIFY title_rank <= 50
