SELECT 'CLIENT' AS table_name, client_id AS identifiant, name AS libelle, opening_date AS depuis
FROM db_client ANTI JOIN db_panier USING (client_id)
UNION ALL
SELECT 'PRODUIT', product_id, product_name, price_date FROM db_produit ANTI JOIN db_ligne_panier USING (product_id)
