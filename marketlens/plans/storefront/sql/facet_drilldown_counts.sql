SELECT collection, a.tag AS selected_tag, b.tag AS other_tag,
       count(DISTINCT product_id) AS product_count
FROM listed_tags a JOIN listed_tags b USING (collection, product_id)
WHERE a.tag <> b.tag
GROUP BY ALL
