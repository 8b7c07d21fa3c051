WITH titles AS (
    SELECT title_id, CAST(sum(if(in_cohort, clicked, 0)) AS BIGINT) AS ours,
           nullif(count(*) FILTER (in_cohort), 0) AS our_rows,
           CAST(sum(clicked) AS BIGINT) AS clicks, count(*) AS n
    FROM seeker_views
    WHERE country = 'us' AND event_date >= DATE '2024-10-23'
    GROUP BY title_id
)
-- Rates are rounded in whole ten-thousandths, so that halves are exact.
SELECT CAST(row_number() OVER (ORDER BY ours DESC NULLS LAST, title_id NULLS LAST) AS INTEGER)
           AS title_rank,
       title_id, ours AS qualified_clicks,
       CAST(sign(ours) * ((20000 * abs(ours) + our_rows) // (2 * our_rows)) * 0.0001 AS VARCHAR)
           AS qualified_ctr,
       clicks AS all_clicks,
       CAST(sign(clicks) * ((20000 * abs(clicks) + n) // (2 * n)) * 0.0001 AS VARCHAR) AS all_ctr
FROM titles
QUALIFY title_rank <= 100
