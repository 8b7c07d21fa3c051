WITH running AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY month_start) AS revenue_to_date
    FROM sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, month_start,
       lag(segment, 1, 'no_purchase') OVER (PARTITION BY customer_id ORDER BY month_start)
           AS old_segment,
       segment AS new_segment, revenue_to_date
FROM running JOIN tiers ON revenue_to_date BETWEEN lowest AND highest
QUALIFY old_segment <> new_segment
