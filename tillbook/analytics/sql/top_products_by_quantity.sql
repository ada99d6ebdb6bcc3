SELECT product_id, product_name, product_source, currency_original, sum(amount)::BIGINT AS quantite_vendue,
       count(DISTINCT cart_id) AS nombre_paniers, sum(products_price) AS chiffre_affaires,
       row_number() OVER (ORDER BY quantite_vendue DESC, product_id)::INTEGER AS rang
FROM db_ligne_panier JOIN db_produit USING (product_id)
GROUP BY product_id, product_name, product_source, currency_original
QUALIFY rang <= 10
