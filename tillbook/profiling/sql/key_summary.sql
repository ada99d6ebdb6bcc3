SELECT table_name, colonne,
       coalesce(sum(n), 0)::BIGINT AS nombre_lignes,
       count(id) AS cles_distinctes,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS valeurs_manquantes,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS doublons,
       nombre_lignes - count(n) AS copies_en_trop,
       valeurs_manquantes + doublons = 0 AS valide
FROM (VALUES ('raw_client', 'client_id'), ('raw_product_csv', 'product_id'), ('raw_product_xml', 'product_id'),
             ('catalog', 'product_id'), ('raw_transactions', 'trsx_id')) AS t (table_name, colonne)
LEFT JOIN (SELECT table_name, id, count(*) AS n FROM raw_keys GROUP BY ALL) USING (table_name)
GROUP BY table_name, colonne
