SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_customers', 'signup_date', customer_id, signup_date
        FROM raw_customers ANTI JOIN date_texts ON text = signup_date
    UNION ALL SELECT 'raw_products', 'launch_date', product_id, launch_date
        FROM raw_products ANTI JOIN date_texts ON text = launch_date
    UNION ALL SELECT 'raw_orders', 'order_date', order_id, order_date
        FROM raw_orders ANTI JOIN date_texts ON text = order_date
    UNION ALL SELECT 'raw_products', 'is_active', product_id, is_active FROM raw_products
        WHERE NOT regexp_full_match(lower(is_active), ' *(true|t|yes|y|on|1|false|f|no|n|off|0) *')
    UNION ALL SELECT 'raw_order_items', 'quantity', order_item_id, quantity FROM raw_order_items
        WHERE NOT regexp_full_match(quantity, ' *[+-]?[0-9]{1,9} *')
    UNION ALL SELECT 'raw_order_items', 'unit_price', order_item_id, unit_price FROM raw_order_items
        WHERE NOT regexp_full_match(unit_price, ' *[+-]?[0-9]+(\.[0-9]+)? *')
           OR ifnull(abs(TRY_CAST(unit_price AS DECIMAL(30, 2))) >= 100000000, true)
) AS rejects (table_name, column_name, row_id, raw_value)
WHERE raw_value IS NOT NULL
GROUP BY ALL
