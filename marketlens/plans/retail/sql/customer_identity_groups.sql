WITH RECURSIVE emails AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(email, ' ')), '') AS email
    FROM raw_customers
    WHERE customer_id IS NOT NULL
),
reach (customer_id, reached) AS (
    SELECT customer_id, customer_id FROM emails
    UNION
    SELECT reach.customer_id, there.customer_id
    FROM reach JOIN emails here ON here.customer_id = reached JOIN emails there USING (email)
)
SELECT customer_id, min(reached) AS identity_id, count(*) AS identity_size
FROM reach
GROUP BY customer_id
