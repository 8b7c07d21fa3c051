SELECT ['missing', 'single', 'repeated'][least(c, 2) + 1] AS customer_match,
       ['missing', 'single', 'repeated'][least(p, 2) + 1] AS product_match,
       count(*) AS sale_count, sum(amount) AS revenue,
       sum(amount * c) AS customer_mart_revenue, sum(amount * p) AS product_mart_revenue
FROM (
    SELECT amount,
           (SELECT count(*) FROM raw_customers r WHERE r.customer_id = sales.customer_id) AS c,
           (SELECT count(*) FROM raw_products r WHERE r.product_id = sales.product_id) AS p
    FROM sales
)
GROUP BY 1, 2
