SELECT min(date) AS premiere_date, max(date) AS derniere_date, count(DISTINCT date) AS nombre_jours_avec_ventes,
       count(*) AS nombre_paniers, sum(cart_price) AS chiffre_affaires_total,
       round(((1000 * sum(cart_price))::HUGEINT // count(*)) * 0.001, 2) AS panier_moyen,
       min(cart_price) AS panier_minimum, max(cart_price) AS panier_maximum,
       (SELECT count(*) FROM db_client) AS nombre_clients,
       (SELECT count(*) FROM db_produit) AS nombre_produits,
       (SELECT count(*) FROM db_ligne_panier) AS nombre_lignes,
       (SELECT strftime(date, '%Y-%m') AS mois FROM db_panier
        GROUP BY mois ORDER BY sum(cart_price) DESC, mois LIMIT 1) AS top_mois,
       (SELECT client_id FROM db_panier JOIN db_client USING (client_id)
        GROUP BY client_id ORDER BY sum(cart_price) DESC, client_id LIMIT 1) AS top_client_id,
       (SELECT product_id FROM db_ligne_panier JOIN db_produit USING (product_id)
        GROUP BY product_id ORDER BY sum(products_price) DESC, product_id LIMIT 1) AS top_product_id
FROM db_panier
