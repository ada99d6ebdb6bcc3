WITH members AS (
    SELECT cart_id, product_id, count(*) OVER (PARTITION BY product_id) AS carts
    FROM (SELECT DISTINCT cart_id, product_id FROM db_ligne_panier)
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS nombre_paniers,
           a.carts AS paniers_a, b.carts AS paniers_b
    FROM members a JOIN members b USING (cart_id)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, nombre_paniers / paniers_a AS confiance_ab, nombre_paniers / paniers_b AS confiance_ba,
       nombre_paniers * (SELECT count(DISTINCT cart_id) FROM members) / (paniers_a * paniers_b) AS lift
FROM pairs
WHERE nombre_paniers >= 3
