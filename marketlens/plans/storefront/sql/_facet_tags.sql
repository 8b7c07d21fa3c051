-- The catalog's rows, once per tag that names a facet.
facet_tags AS (
    SELECT *, split_part(tag, '_', 1) AS facet, substr(tag, strpos(tag, '_') + 1) AS facet_value
    FROM (SELECT product_id, collections, unnest(tags) AS tag FROM raw_products)
    WHERE product_id IS NOT NULL AND strpos(tag, '_') > 1
),
listed_tags AS (
    SELECT * FROM (SELECT *, unnest(collections) AS collection FROM facet_tags)
    WHERE collection IS NOT NULL
)
