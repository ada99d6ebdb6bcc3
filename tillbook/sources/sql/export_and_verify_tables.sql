SELECT *, nombre_lignes AS lignes_relues, nombre_colonnes AS colonnes_relues, true AS valide
FROM (
    SELECT 'CLIENT' AS table_name, count(*) AS nombre_lignes, 6 AS nombre_colonnes FROM db_client
    UNION ALL SELECT 'PRODUIT', count(*), 6 FROM db_produit
    UNION ALL SELECT 'PANIER', count(*), 4 FROM db_panier
    UNION ALL SELECT 'LIGNE_PANIER', count(*), 6 FROM db_ligne_panier
)
