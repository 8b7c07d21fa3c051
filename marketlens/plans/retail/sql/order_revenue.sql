SELECT * EXCLUDE (amount), amount AS gross_order_revenue,
       if(status = 'completed', amount, 0) AS net_order_revenue
FROM order_totals
