SELECT *
FROM (
    SELECT 'raw_orders', 'customer_id', order_id, customer_id
        FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_order_items', 'order_id', order_item_id, order_id
        FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_items', 'product_id', order_item_id, product_id
        FROM raw_order_items ANTI JOIN raw_products USING (product_id)
) AS orphans (table_name, column_name, row_id, missing_id)
WHERE missing_id IS NOT NULL
