SELECT line_no, trsx_id, product_id, price, product_price_original, currency_original, price_date,
       price::DECIMAL(28, 2) - product_price_original AS ecart_prix_catalogue
FROM typed_lines LEFT JOIN db_produit USING (product_id)
