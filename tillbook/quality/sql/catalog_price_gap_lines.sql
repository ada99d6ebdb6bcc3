SELECT line_no, trsx_id, date, l.product_id, price, product_price, price_date,
       price::DECIMAL(28, 2) - product_price AS ecart_prix_catalogue
FROM typed_lines l LEFT JOIN typed_catalog c ON c.product_id IS NOT DISTINCT FROM l.product_id
WHERE coalesce(abs(ecart_prix_catalogue) > 0.01 + 0.00001 * abs(product_price::DECIMAL(28, 2)), true)
