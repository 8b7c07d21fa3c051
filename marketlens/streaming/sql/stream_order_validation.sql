SELECT * EXCLUDE (findings), [f FOR f IN findings IF f IS NOT NULL] AS problems,
       list_count(findings) = 0 AS accepted
FROM (
    SELECT raw_orders.*, [
        if(order_id IS NULL, 'null_order_id', NULL),
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(customer_id IS NOT NULL AND known IS NULL, 'unknown_customer', NULL),
        if(order_date IS NOT NULL AND day IS NULL, 'bad_date', NULL),
        if(status NOT IN ('completed', 'refunded', 'cancelled'), 'bad_status', NULL)
    ] AS findings
    FROM raw_orders
    LEFT JOIN (SELECT DISTINCT customer_id AS known FROM raw_customers) ON known = customer_id
    LEFT JOIN date_texts ON text = order_date
)
