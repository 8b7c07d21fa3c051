SELECT * EXCLUDE (last_load_date) FROM weekly_revenue WHERE week_start = DATE '2023-08-21'
