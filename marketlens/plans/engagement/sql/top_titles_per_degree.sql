WITH recent AS (
    SELECT account_id, title_id, ifnull(clicked, 0) AS clicks,
           avg(ifnull(clicked, 0)) OVER (PARTITION BY title_id) AS all_ctr
    FROM seeker_views
    WHERE event_date >= DATE '2024-10-23' AND title_id IS NOT NULL
),
cohorts AS (
    SELECT degree, title_id, count(*) AS cohort_impressions,
           CAST(sum(clicks) AS BIGINT) AS cohort_clicks, avg(clicks) AS cohort_ctr, all_ctr
    FROM recent
    JOIN (SELECT DISTINCT account_id, degree FROM profiles WHERE searchable = 'yes' AND degree > '')
        USING (account_id)
    GROUP BY ALL
)
SELECT degree,
       CAST(row_number() OVER (PARTITION BY degree ORDER BY cohort_clicks DESC, title_id) AS INT)
           AS title_rank,
       * EXCLUDE (degree), cohort_ctr / nullif(all_ctr, 0) AS lift
FROM cohorts
WHERE cohort_clicks > 0
QUALIFY title_rank <= 10
