SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, title_id,
       count(*) AS all_impressions, CAST(ifnull(sum(clicked), 0) AS BIGINT) AS all_clicks,
       count(*) FILTER (in_cohort) AS qualified_impressions,
       CAST(ifnull(sum(clicked) FILTER (in_cohort), 0) AS BIGINT) AS qualified_clicks
FROM seeker_views
WHERE country = 'us'
GROUP BY 1, 2
