WITH counts (controle, criticite, nombre_anomalies) AS (
    SELECT 'missing_cells', 'Bloquante', coalesce(sum(6 - list_count(cells)), 0)::BIGINT
    FROM (SELECT [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM edited_produit)
    UNION ALL
    SELECT 'primary_key', 'Bloquante', 2 * count(*) - count(DISTINCT [product_id]) - count(product_id)
    FROM edited_produit
    UNION ALL
    SELECT 'sold_product_exists', 'Bloquante', count(*) FROM db_ligne_panier ANTI JOIN edited_produit USING (product_id)
    UNION ALL
    SELECT 'positive_price', 'Bloquante', count(*) FROM edited_produit WHERE coalesce(product_price_original, 0) <= 0
    UNION ALL
    SELECT 'one_price_per_product', 'Avertissement', count(product_id)
    FROM (SELECT product_id FROM edited_produit GROUP BY ALL HAVING count(DISTINCT product_price_original) > 1)
    UNION ALL
    SELECT 'price_ceiling', 'Avertissement', count(*) FROM edited_produit WHERE product_price_original > 100000
    UNION ALL
    SELECT 'repeated_names', 'Information', count(product_name)
    FROM (FROM edited_produit QUALIFY count(*) OVER (PARTITION BY product_name) > 1)
)
SELECT *,
       CASE WHEN nombre_anomalies = 0 THEN 'CONFORME' WHEN criticite = 'Bloquante' THEN 'ANOMALIE'
            ELSE upper(criticite) END AS statut,
       if(bool_or(statut = 'ANOMALIE') OVER (), 'ÉCHEC', 'SUCCÈS') AS statut_global
FROM counts
