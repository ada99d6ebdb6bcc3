SELECT 'raw_client' AS table_name, count(*) AS nombre_lignes, 6 AS nombre_colonnes FROM raw_client
UNION ALL SELECT 'raw_product_csv', count(*), 4 FROM raw_product_csv
UNION ALL SELECT 'raw_product_xml', count(*), 4 FROM raw_product_xml
UNION ALL SELECT 'raw_transactions', count(*), 9 FROM raw_transactions
UNION ALL SELECT 'CLIENT', count(*), 6 FROM db_client
UNION ALL SELECT 'PRODUIT', count(*), 6 FROM db_produit
UNION ALL SELECT 'PANIER', count(*), 4 FROM db_panier
UNION ALL SELECT 'LIGNE_PANIER', count(*), 6 FROM db_ligne_panier
