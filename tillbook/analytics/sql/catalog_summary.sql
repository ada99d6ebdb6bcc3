SELECT 'both' AS niveau, product_source, currency_original, count(*) AS nombre_produits,
       round(((1000 * sum(product_price_original))::HUGEINT // count(*)) * 0.001, 2) AS prix_moyen,
       min(product_price_original) AS prix_minimum, max(product_price_original) AS prix_maximum
FROM db_produit GROUP BY ALL
UNION ALL BY NAME
SELECT 'source' AS niveau, product_source, count(*) AS nombre_produits FROM db_produit GROUP BY ALL
UNION ALL BY NAME
SELECT 'currency' AS niveau, currency_original, count(*) AS nombre_produits FROM db_produit GROUP BY ALL
