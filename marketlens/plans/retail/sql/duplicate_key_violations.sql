SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_customers', 'email', lower(email) FROM raw_customers
    UNION ALL SELECT 'raw_customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'raw_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_item_id', order_item_id FROM raw_order_items
) AS cells (table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
