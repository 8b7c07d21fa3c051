SELECT * EXCLUDE (amount), CAST(amount AS DECIMAL(21, 2)) AS gross_item_revenue FROM shop_items
