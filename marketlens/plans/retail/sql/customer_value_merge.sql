WITH standing AS (
    SELECT order_id, customer_id,
           bool_or(status = 'completed') AND NOT bool_or(status IN ('refunded', 'cancelled'))
               AS stands
    FROM shop_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY order_id, customer_id
),
valued AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT order_id) FILTER (stands) AS standing_orders,
           ifnull(sum(amount) FILTER (stands), 0) AS lifetime_revenue
    FROM standing LEFT JOIN shop_items USING (order_id)
    GROUP BY customer_id
)
SELECT valued.*, segment AS customer_segment
FROM valued JOIN tiers ON lifetime_revenue BETWEEN lowest AND highest
