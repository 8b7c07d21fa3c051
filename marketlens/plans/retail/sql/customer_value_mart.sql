SELECT customer_totals.*, segment AS customer_segment
FROM customer_totals JOIN tiers ON lifetime_revenue BETWEEN lowest AND highest
