SELECT product_id, product_price AS product_price_original
FROM typed_catalog
WHERE product_source = 'INTERNE' AND currency_original = 'EUR'
