SELECT product_id, product_name, product_price, price_date, product_source,
       count(*) OVER same_id AS nombre_lignes, count(DISTINCT product_source) OVER same_id = 2 AS in_both_feeds
FROM typed_catalog
WINDOW same_id AS (PARTITION BY product_id)
QUALIFY nombre_lignes > 1
