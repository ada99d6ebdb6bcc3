WITH ids (colonne, id, pattern) AS (
    SELECT 'client_id', client_id, 'CLI[0-9]{4}' FROM raw_client
    UNION ALL SELECT 'product_id', product_id, 'PRD[0-9]{4}' FROM raw_catalog
    UNION ALL SELECT 'trsx_id', trsx_id, 'TRX[0-9]{6}' FROM raw_transactions
    UNION ALL SELECT 'cart_id', cart_id, 'CRT[0-9]{5}' FROM raw_transactions
)
SELECT colonne, count(*) AS nombre_lignes,
       count(*) - count(*) FILTER (regexp_full_match(id, pattern)) AS invalides_stricts,
       count(*) - count(*) FILTER (regexp_full_match(id, pattern || '[0-9]*')) AS invalides_larges
FROM ids
GROUP BY colonne
