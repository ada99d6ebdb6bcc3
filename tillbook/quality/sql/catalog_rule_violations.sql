SELECT product_id, product_name, product_source, currency_original, product_price_original,
       coalesce(currency_original NOT IN ('EUR', 'USD'), true) AS bad_currency,
       coalesce(product_source NOT IN ('INTERNE', 'EXTERNE'), true) AS bad_source,
       CASE product_source WHEN 'INTERNE' THEN currency_original IS DISTINCT FROM 'EUR'
                           WHEN 'EXTERNE' THEN currency_original IS DISTINCT FROM 'USD'
                           ELSE false END AS bad_pair,
       coalesce(product_price_original <= 0, true) AS bad_price
FROM edited_produit
WHERE bad_currency OR bad_source OR bad_pair OR bad_price
