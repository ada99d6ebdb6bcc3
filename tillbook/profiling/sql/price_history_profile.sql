SELECT product_id, count(*) AS nombre_lignes, count(DISTINCT product_price) AS nombre_prix,
       count(DISTINCT price_date) AS nombre_dates
FROM typed_catalog
WHERE product_id IS NOT NULL
GROUP BY product_id
