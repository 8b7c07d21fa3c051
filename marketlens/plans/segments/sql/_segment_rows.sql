-- Charges and new jobs under their occupations.
segment_charges AS (
    SELECT * FROM (SELECT *, unnest(occupations) AS occupation FROM charges)
    WHERE country <> '' AND occupation <> ''
),
-- The quotient is rounded in whole ten-thousandths of a cent, so that halves are exact.
weekly_revenue AS (
    SELECT week_start, occupation, country, CAST(cents AS BIGINT) AS revenue_cents, job_count,
           sign(cents) * ((20000 * abs(cents) + job_count) // nullif(2 * job_count, 0)) / 1e6
               AS revenue_per_job,
           last_load_date
    FROM (
        SELECT week_start, occupation, country, sum(revenue_cents) AS cents,
               count(DISTINCT job_key) AS job_count, max(load_date) AS last_load_date
        FROM segment_charges
        GROUP BY ALL
    )
),
new_jobs AS (
    SELECT *, unnest(occupations) AS occupation, CAST(stated_hour AS DATE) AS snapshot_day,
           country IN ('US', 'CA', 'DE', 'FR', 'GB', 'NL', 'AU', 'MX', 'ES', 'BR', 'IT', 'IE', 'BE',
                       'CH', 'SE', 'PL', 'SG', 'IN', 'JP') AS on_dashboard
    FROM snapshots
    WHERE stated_hour IS NOT NULL AND feed_id = 50461 AND age_days = 0 AND duplicate_status <> 1
      AND classes_attached IS NOT NULL
      AND if(visibility = 'sponsored', sponsorship = 'spon_active',
             visibility IN ('organic', 'jobalert'))
),
rated_rows AS (
    SELECT * FROM new_jobs
    WHERE on_dashboard AND classes_defined > 0 AND len(string_split(occupation, '_')) <= 2
),
job_rates AS (
    SELECT snapshot_day, country, occupation, job_id,
           round(sum(classes_attached / classes_defined), 4) AS attach_rate
    FROM rated_rows
    GROUP BY ALL
)
