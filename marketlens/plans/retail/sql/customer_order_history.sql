SELECT * FROM customer_totals
