SELECT trsx_id, strftime(date, '%Y-%m') AS mois, date, cart_id, client_id, status, sexe, age,
       product_id, product_name, product_source, currency_original, amount, price, products_price
FROM db_ligne_panier JOIN db_panier USING (cart_id) JOIN db_client USING (client_id) JOIN db_produit USING (product_id)
