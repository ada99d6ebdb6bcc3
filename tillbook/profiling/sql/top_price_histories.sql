SELECT product_id, count(*) AS nombre_lignes, count(DISTINCT product_price) AS nombre_prix,
       count(DISTINCT price_date) AS nombre_dates,
       row_number() OVER (ORDER BY nombre_lignes DESC, nombre_prix DESC, nombre_dates DESC, product_id)::INTEGER AS rang
FROM typed_catalog
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY rang <= 20
