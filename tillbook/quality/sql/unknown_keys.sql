SELECT 'client_id' AS colonne, n.client_id AS valeur, count(*) AS nombre_lignes
FROM new_carts n ANTI JOIN raw_client c ON c.client_id IS NOT DISTINCT FROM n.client_id
GROUP BY ALL
UNION ALL
SELECT 'product_id', l.product_id, count(*)
FROM raw_transactions l ANTI JOIN raw_catalog p ON p.product_id IS NOT DISTINCT FROM l.product_id
GROUP BY ALL
