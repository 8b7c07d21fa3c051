WITH valued AS (
    SELECT marketing_channel, ifnull(sum(amount), 0) AS revenue
    FROM (SELECT DISTINCT customer_id, marketing_channel FROM raw_customers)
    LEFT JOIN sales USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, marketing_channel
)
SELECT marketing_channel, customer_segment, count(*) AS customer_count,
       sum(revenue) AS lifetime_revenue
FROM (
    SELECT *, unnest([segment, 'SUBTOTAL']) AS customer_segment
    FROM valued JOIN tiers ON revenue BETWEEN lowest AND highest
)
GROUP BY ALL
