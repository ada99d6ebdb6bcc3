SELECT * RENAME (product_price AS product_price_original) FROM typed_catalog
