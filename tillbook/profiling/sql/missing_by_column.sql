WITH counts AS (
    SELECT 'CLIENT' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM typed_clients) ON COLUMNS(*))
    UNION ALL
    SELECT 'PRODUIT', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM typed_catalog) ON COLUMNS(*))
    UNION ALL
    SELECT 'TRANSACTIONS', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM typed_lines) ON COLUMNS(*))
)
SELECT table_name, name AS colonne, value AS valeurs_manquantes FROM counts WHERE value > 0
