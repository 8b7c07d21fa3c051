SELECT product_id, product_name, category, is_active,
       count(DISTINCT if(status = 'completed', order_id, NULL)) AS completed_orders,
       CAST(sum(if(status = 'completed', quantity, NULL)) AS BIGINT) AS units_sold,
       sum(if(status = 'completed', amount, NULL)) AS gross_revenue,
       count(DISTINCT if(status = 'refunded', order_id, NULL)) AS refunded_orders,
       count(DISTINCT if(status = 'cancelled', order_id, NULL)) AS cancelled_orders
FROM shop_products LEFT JOIN order_lines USING (product_id)
GROUP BY ALL
