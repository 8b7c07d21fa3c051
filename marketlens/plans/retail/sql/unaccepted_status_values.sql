SELECT status, count(*) AS row_count
FROM raw_orders
WHERE status NOT IN ('completed', 'refunded', 'cancelled')
GROUP BY status
