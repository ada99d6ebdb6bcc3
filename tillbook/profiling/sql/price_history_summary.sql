SELECT count(*) AS nombre_produits, count(*) FILTER (n > 1) AS plusieurs_lignes,
       count(*) FILTER (prices > 1) AS plusieurs_prix, count(*) FILTER (dates > 1) AS plusieurs_dates
FROM (
    SELECT count(*) AS n, count(DISTINCT product_price) AS prices, count(DISTINCT price_date) AS dates
    FROM typed_catalog WHERE product_id IS NOT NULL GROUP BY product_id
)
