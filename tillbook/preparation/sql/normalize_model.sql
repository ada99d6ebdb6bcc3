SELECT table_name,
       count(cells) AS nombre_lignes,
       nombre_colonnes,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS valeurs_manquantes,
       count(cells) - count(DISTINCT cells) AS doublons_complets,
       count(DISTINCT cells[1]) AS cles_distinctes
FROM (VALUES ('CLIENT', 6), ('PRODUIT', 6), ('PANIER', 4), ('LIGNE_PANIER', 6)) AS t (table_name, nombre_colonnes)
LEFT JOIN model_rows USING (table_name)
GROUP BY ALL
