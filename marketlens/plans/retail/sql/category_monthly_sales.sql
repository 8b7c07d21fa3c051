SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, category,
       count(DISTINCT if(status = 'completed', order_id, NULL)) AS completed_orders,
       count(DISTINCT if(status = 'refunded', order_id, NULL)) AS refunded_orders,
       count(DISTINCT if(status = 'cancelled', order_id, NULL)) AS cancelled_orders,
       ifnull(sum(if(status = 'completed', amount, NULL)), 0) AS revenue,
       refunded_orders / nullif(completed_orders + refunded_orders, 0) AS refund_rate
FROM order_lines
LEFT JOIN (SELECT DISTINCT product_id, category FROM raw_products) USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
