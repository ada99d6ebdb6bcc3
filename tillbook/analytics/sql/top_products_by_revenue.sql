SELECT product_id, product_name, sum(amount)::BIGINT AS quantite_vendue, sum(products_price) AS chiffre_affaires,
       row_number() OVER (ORDER BY chiffre_affaires DESC, product_id)::INTEGER AS rang
FROM db_ligne_panier JOIN db_produit USING (product_id)
GROUP BY product_id, product_name
QUALIFY rang <= 10
