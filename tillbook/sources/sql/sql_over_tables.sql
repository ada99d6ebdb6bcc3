SELECT strftime(date, '%Y-%m') AS mois, status, product_source,
       count(*) AS nombre_lignes, count(DISTINCT cart_id) AS nombre_paniers,
       sum(amount)::BIGINT AS quantite_vendue, sum(products_price) AS chiffre_affaires
FROM db_ligne_panier JOIN db_panier USING (cart_id) JOIN db_client USING (client_id) JOIN db_produit USING (product_id)
GROUP BY ALL
