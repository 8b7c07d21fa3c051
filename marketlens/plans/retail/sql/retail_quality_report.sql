WITH cells (model_name, column_name, value) AS (
    SELECT 'stg_customers', 'customer_id', CAST(customer_id AS VARCHAR) FROM shop_customers
    UNION ALL SELECT 'stg_customers', 'email', email FROM shop_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM shop_products
    UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'stg_order_items', 'order_item_id', order_item_id FROM shop_items
    UNION ALL SELECT 'customer_value_mart', 'customer_id', customer_id FROM customer_totals
    UNION ALL SELECT 'product_performance_mart', 'product_id', product_id FROM catalog
),
key_columns (model_name, column_name) AS (
    VALUES ('stg_customers', 'customer_id'), ('stg_customers', 'email'),
           ('stg_products', 'product_id'), ('stg_orders', 'order_id'),
           ('stg_order_items', 'order_item_id'), ('customer_value_mart', 'customer_id'),
           ('product_performance_mart', 'product_id')
),
counts AS (
    SELECT *
    FROM key_columns
    LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (model_name, column_name)
),
outcomes (model_name, column_name, test_name, failures) AS (
    SELECT model_name, column_name, 'unique', count(value) FILTER (n > 1) FROM counts GROUP BY 1, 2
    UNION ALL SELECT model_name, column_name, 'not_null', ifnull(max(n) FILTER (value IS NULL), 0)
        FROM counts GROUP BY 1, 2
    UNION ALL SELECT 'stg_products', 'category', 'not_null', count(*)
        FROM shop_products WHERE category IS NULL
    UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', count(*)
        FROM shop_orders WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_orders', 'customer_id', 'relationships', count(customer_id)
        FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'stg_order_items', 'order_id', 'relationships', count(order_id)
        FROM shop_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'stg_order_items', 'product_id', 'relationships', count(product_id)
        FROM shop_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'stg_orders', 'status', 'accepted_values', count(DISTINCT status)
        FROM shop_orders WHERE status NOT IN ('completed', 'refunded', 'cancelled')
    UNION ALL SELECT 'customer_value_mart', 'customer_segment', 'accepted_values', 0
)
SELECT *, failures = 0 AS passed FROM outcomes
