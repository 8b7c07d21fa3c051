SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, device,
       CASE WHEN v.account_id IS NULL THEN 'anonymous' WHEN qualifies IS NULL THEN 'no_profile'
            WHEN qualifies THEN 'qualified' ELSE 'other' END AS audience,
       count(*) AS impression_count, CAST(ifnull(sum(clicked), 0) AS BIGINT) AS click_count,
       click_count / impression_count AS click_rate
FROM seeker_views v
ASOF LEFT JOIN (
    SELECT account_id, profile_date, bool_or(qualifies) AS qualifies
    FROM checked_profiles
    GROUP BY ALL
) p ON p.account_id = v.account_id AND event_date >= profile_date
WHERE country = 'us'
GROUP BY 1, 2, 3
