SELECT relation_name, layer, layer IN ('raw', 'mart') AS is_stored, row_count
FROM (
    SELECT 'raw_customers', 'raw', count(*) FROM raw_customers
    UNION ALL SELECT 'raw_products', 'raw', count(*) FROM raw_products
    UNION ALL SELECT 'raw_orders', 'raw', count(*) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'raw', count(*) FROM raw_order_items
    UNION ALL SELECT 'stg_customers', 'staging', count(*) FROM shop_customers
    UNION ALL SELECT 'stg_products', 'staging', count(*) FROM shop_products
    UNION ALL SELECT 'stg_orders', 'staging', count(*) FROM shop_orders
    UNION ALL SELECT 'stg_order_items', 'staging', count(*) FROM shop_items
    UNION ALL SELECT 'order_revenue', 'intermediate', count(*) FROM order_totals
    UNION ALL SELECT 'customer_order_history', 'intermediate', count(*) FROM customer_totals
    UNION ALL SELECT 'customer_value_mart', 'mart', count(*) FROM customer_totals
    UNION ALL SELECT 'product_performance_mart', 'mart', count(*) FROM catalog
) AS relations (relation_name, layer, row_count)
