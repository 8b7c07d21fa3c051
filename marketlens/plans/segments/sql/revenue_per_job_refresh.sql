SELECT * FROM weekly_revenue
