SELECT facet, facet_value, count(DISTINCT product_id) AS product_count,
       count(DISTINCT order_id) AS completed_orders, ifnull(sum(amount), 0) AS revenue
FROM (SELECT DISTINCT product_id, facet, facet_value FROM facet_tags)
LEFT JOIN sales USING (product_id)
GROUP BY ALL
