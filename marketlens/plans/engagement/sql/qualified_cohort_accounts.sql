SELECT account_id, min(profile_date) AS first_qualified
FROM checked_profiles
WHERE qualifies AND account_id IS NOT NULL
GROUP BY account_id
