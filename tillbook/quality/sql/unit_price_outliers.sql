SELECT line_no, trsx_id, product_id, price,
       quantile_disc(price, 0.5) OVER product AS prix_median, count(*) OVER product AS nombre_lignes
FROM typed_lines
WHERE product_id IS NOT NULL AND price > 0
WINDOW product AS (PARTITION BY product_id)
QUALIFY nombre_lignes >= 5 AND (price > 10 * prix_median::DECIMAL(28, 2) OR 10 * price::DECIMAL(28, 2) < prix_median)
