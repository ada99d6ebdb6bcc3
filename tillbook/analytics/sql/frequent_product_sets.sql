WITH RECURSIVE members AS (SELECT DISTINCT cart_id, product_id FROM db_ligne_panier),
sizes AS (SELECT count(DISTINCT cart_id) AS carts, greatest(5, ceil(carts / 1000)) AS needed FROM members),
occurrences AS (
    SELECT cart_id, [product_id] AS produits FROM members
    UNION ALL
    SELECT cart_id, list_append(produits, product_id)
    FROM occurrences JOIN members USING (cart_id)
    WHERE product_id > produits[-1]
    QUALIFY count(*) OVER (PARTITION BY produits, product_id) >= (SELECT needed FROM sizes)
)
SELECT produits, len(produits)::INTEGER AS taille, count(*) AS nombre_paniers,
       count(*) / (SELECT carts FROM sizes) AS support
FROM occurrences
WHERE len(produits) > 1
GROUP BY produits
