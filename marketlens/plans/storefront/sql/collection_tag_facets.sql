SELECT collection, facet, facet_value, count(DISTINCT product_id) AS product_count
FROM listed_tags
GROUP BY ALL
