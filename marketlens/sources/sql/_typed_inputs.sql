-- The input tables with their text typed. Text outside the exact form is null.
date_texts AS (
    SELECT text, TRY_CAST(trim(text, ' ') AS DATE) AS day
    FROM (
        SELECT signup_date AS text FROM raw_customers
        UNION SELECT launch_date FROM raw_products
        UNION SELECT order_date FROM raw_orders
        UNION SELECT revenue_day FROM job_revenue_daily
    )
    WHERE regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND text NOT LIKE '%0000-%'
      AND day IS NOT NULL
),
shop_customers AS (
    SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS customer_name,
           lower(email) AS email, day AS signup_date, country, state, marketing_channel
    FROM raw_customers LEFT JOIN date_texts ON text = signup_date
),
shop_products AS (
    SELECT product_id, product_name, category, day AS launch_date,
           CASE WHEN regexp_full_match(lower(is_active), ' *(true|t|yes|y|on|1) *') THEN true
                WHEN regexp_full_match(lower(is_active), ' *(false|f|no|n|off|0) *') THEN false
           END AS is_active
    FROM raw_products LEFT JOIN date_texts ON text = launch_date
),
shop_orders AS (
    SELECT order_id, customer_id, day AS order_date, status
    FROM raw_orders LEFT JOIN date_texts ON text = order_date
),
shop_items AS (
    SELECT *, quantity * CAST(unit_price AS DECIMAL(21, 2)) AS amount
    FROM (
        SELECT order_item_id, order_id, product_id,
               CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]{1,9} *')
                    THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
               CASE WHEN regexp_full_match(unit_price, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                    THEN TRY_CAST(TRY_CAST(unit_price AS DECIMAL(30, 2)) AS DECIMAL(10, 2))
               END AS unit_price
        FROM raw_order_items
    )
),
charges AS (
    SELECT job_revenue_daily.*, day, CAST(date_trunc('week', day) AS DATE) AS week_start
    FROM job_revenue_daily JOIN date_texts ON text = revenue_day
),
snapshots AS (
    SELECT *, make_timestamp(epoch * 1000000) AS seen_at,
           CASE WHEN snapshot_hour NOT LIKE '%0000-%' AND regexp_full_match(
                    snapshot_hour, ' *[0-9]{4}(-[0-9]{2}){2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2} *')
                THEN TRY_CAST(trim(snapshot_hour, ' ') AS TIMESTAMP) END AS stated_hour
    FROM job_snapshots
),
updates AS (
    SELECT *, CAST(make_timestamp(epoch * 1000000) AS DATE) AS day,
           state IS NOT DISTINCT FROM 0 AS hides,
           [CAST(t AS BIGINT) FOR t IN rule_ids IF regexp_full_match(t, ' *[0-9]{1,18} *')] AS ids
    FROM visibility_updates
),
exports AS (SELECT *, make_timestamp(epoch * 1000000) AS exported_at FROM config_snapshots)
