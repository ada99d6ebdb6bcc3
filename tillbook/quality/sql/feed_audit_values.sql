SELECT 'raw_client' AS subject, unnest(['opening_date', 'age', 'sexe', 'status']) AS colonne,
       unnest([count(*) - count(opening_date), count(*) - count(*) FILTER (age BETWEEN 0 AND 120),
               count(*) - count(*) FILTER (sexe IN ('F', 'M')),
               count(*) - count(*) FILTER (status IN ('active', 'inactive'))]) AS nombre_anomalies
FROM typed_clients
UNION ALL
SELECT unnest(['raw_product_csv', 'raw_product_xml', 'catalog']), unnest(['price_date', 'price_date', 'product_price']),
       unnest([count(*) FILTER (price_date IS NULL AND product_source = 'INTERNE'),
               count(*) FILTER (price_date IS NULL AND product_source = 'EXTERNE'),
               count(*) FILTER (product_price <= 0)])
FROM typed_catalog
UNION ALL
SELECT 'raw_transactions', unnest(['date', 'amount', 'price', 'products_price', 'cart_price']),
       unnest([count(*) - count(date), count(*) FILTER (amount <= 0), count(*) FILTER (price <= 0),
               count(*) FILTER (products_price < 0), count(*) FILTER (cart_price < 0)])
FROM typed_lines
