WITH cells AS (
    SELECT published, unnest(['amount', 'price', 'products_price']) AS colonne,
           unnest([amount::DECIMAL(28, 2), price, products_price]) AS v
    FROM (SELECT true AS published, * FROM db_ligne_panier
          UNION ALL BY NAME SELECT false AS published, * FROM new_lines)
),
cuts AS (
    SELECT colonne, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS points
    FROM (SELECT colonne, list(v ORDER BY v) AS sorted FROM cells WHERE published GROUP BY colonne)
),
counts AS (
    SELECT colonne, if(v IS NULL, 0, 1 + coalesce(len([p FOR p IN points IF p < v]), 0))::INTEGER AS tranche,
           count(*) FILTER (published) AS lignes_publiees, count(*) FILTER (NOT published) AS lignes_recues
    FROM cells LEFT JOIN cuts USING (colonne)
    GROUP BY ALL
)
SELECT *, lignes_publiees / (SELECT nullif(count(*), 0) FROM db_ligne_panier) AS part_publiee,
       lignes_recues / (SELECT nullif(count(*), 0) FROM raw_transactions) AS part_recue
FROM counts
