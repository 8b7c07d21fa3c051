WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month
        FROM shop_customers
        WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
        GROUP BY customer_id
    )
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since_signup,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate
FROM members JOIN shop_orders USING (customer_id)
WHERE status = 'completed' AND order_date >= cohort_month
GROUP BY 1, 2, 3
