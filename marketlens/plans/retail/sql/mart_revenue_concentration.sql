SELECT *, rank() OVER best_first AS revenue_rank,
       sum(revenue) OVER best_first AS cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY mart_name), 0)
           AS cumulative_share
FROM (
    SELECT 'customer_value_mart', customer_id, ifnull(sum(amount), 0)
    FROM shop_customers LEFT JOIN sales USING (customer_id) GROUP BY ALL
    UNION ALL
    SELECT 'product_performance_mart', product_id, ifnull(sum(amount), 0)
    FROM shop_products LEFT JOIN sales USING (product_id) GROUP BY ALL
) AS totals (mart_name, entity_id, revenue)
WHERE entity_id IS NOT NULL
WINDOW best_first AS (PARTITION BY mart_name ORDER BY revenue DESC)
