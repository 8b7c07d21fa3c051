WITH raw_rows (table_name, fields) AS (
    SELECT 'raw_customers', [customer_id::VARCHAR, first_name, last_name, email, signup_date,
                             country, state, marketing_channel] FROM raw_customers
    UNION ALL SELECT 'raw_products',
        [product_id::VARCHAR, product_name, category, launch_date, is_active] FROM raw_products
    UNION ALL SELECT 'raw_orders',
        [order_id::VARCHAR, customer_id::VARCHAR, order_date, status] FROM raw_orders
    UNION ALL SELECT 'raw_order_items',
        [order_item_id::VARCHAR, order_id::VARCHAR, product_id::VARCHAR, quantity, unit_price]
        FROM raw_order_items
),
required (table_name, column_name, place) AS (
    VALUES ('raw_customers', 'customer_id', 1), ('raw_customers', 'email', 4),
           ('raw_products', 'product_id', 1), ('raw_products', 'category', 3),
           ('raw_orders', 'order_id', 1), ('raw_orders', 'customer_id', 2),
           ('raw_order_items', 'order_item_id', 1)
)
SELECT table_name, column_name, fields
FROM raw_rows JOIN required USING (table_name)
WHERE fields[place] IS NULL
