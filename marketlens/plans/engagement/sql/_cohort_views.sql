-- Résumés checked against the standard cohort, and job seekers' impressions with their membership.
checked_profiles AS (
    SELECT *, ifnull(
        profile_date >= DATE '2011-01-01' AND country = 'us' AND searchable = 'yes'
        AND (contains(degree, 'law') OR contains(degree, 'attorney'))
        AND contains(last_title, 'attorney') AND NOT contains(last_title, 'assistant'), false
    ) AS qualifies
    FROM profiles
),
seeker_views AS (
    SELECT *, ifnull(
        account_id IN (SELECT account_id FROM checked_profiles WHERE qualifies), false
    ) AS in_cohort
    FROM impressions
    WHERE traffic_group <> 'privileged' AND traffic_group <> 'spider'
)
