SELECT order_date, status, count(*) AS line_count,
       CAST(ifnull(sum(quantity), 0) AS BIGINT) AS total_units,
       ifnull(sum(amount), 0) AS gross_revenue,
       if(status = 'completed', gross_revenue, 0) AS net_revenue
FROM order_lines
GROUP BY order_date, status
