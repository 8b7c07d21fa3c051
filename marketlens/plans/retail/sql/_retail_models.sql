-- The retail models as plain joins, in which repeated rows multiply.
order_lines AS (SELECT * FROM shop_orders JOIN shop_items USING (order_id)),
sales AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount) FROM order_lines WHERE status = 'completed'
),
order_totals AS (
    SELECT order_id, customer_id, order_date, status, count(order_item_id) AS item_count,
           CAST(sum(quantity) AS BIGINT) AS total_units, sum(amount) AS amount
    FROM shop_orders LEFT JOIN shop_items USING (order_id)
    GROUP BY ALL
),
customer_totals AS (
    SELECT customer_id, customer_name, email, signup_date, state, marketing_channel,
           min(if(status = 'completed', order_date, NULL)) AS first_order_date,
           max(if(status = 'completed', order_date, NULL)) AS last_order_date,
           count(order_id) AS total_orders,
           count(if(status = 'completed', order_id, NULL)) AS completed_orders,
           count(if(status = 'refunded', order_id, NULL)) AS refunded_orders,
           count(if(status = 'cancelled', order_id, NULL)) AS cancelled_orders,
           ifnull(sum(if(status = 'completed', amount, NULL)), 0) AS lifetime_revenue,
           ifnull(avg(if(status = 'completed', amount, NULL)), 0) AS avg_completed_order_value
    FROM shop_customers LEFT JOIN order_totals USING (customer_id)
    GROUP BY ALL
),
tiers (segment, lowest, highest) AS (
    VALUES ('no_purchase', -1e40, 0), ('low_value', 0.01, 99.99),
           ('mid_value', 100, 199.99), ('high_value', 200, 1e40)
),
catalog AS (SELECT DISTINCT product_id, product_name, category, is_active FROM shop_products)
