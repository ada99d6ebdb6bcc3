WITH texts AS (
    SELECT dataset, colonne, valeur, count(*) AS n,
           CASE WHEN colonne LIKE '%date'
                THEN regexp_full_match(valeur, '\d{4}-\d\d-\d\d') AND valeur >= '0001'
                     AND TRY_CAST(valeur AS DATE) IS NOT NULL
                WHEN NOT regexp_full_match(valeur, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*') THEN false
                WHEN colonne LIKE '%price' THEN TRY_CAST(valeur AS DECIMAL(18, 2)) IS NOT NULL
                ELSE TRY_CAST(valeur AS DECIMAL(38, 19)) = TRY_CAST(TRY_CAST(valeur AS DECIMAL(38, 19)) AS BIGINT)
           END IS TRUE AS readable
    FROM raw_cells
    WHERE colonne LIKE '%date' OR colonne LIKE '%price' OR colonne IN ('age', 'amount')
    GROUP BY dataset, colonne, valeur
)
SELECT dataset AS feed, colonne, sum(n)::BIGINT AS nb_lignes,
       sum(if(valeur IS NULL, n, 0))::BIGINT AS nb_absentes,
       sum(if(valeur IS NOT NULL AND NOT readable, n, 0))::BIGINT AS nb_illisibles,
       sum(if(readable, n, 0))::BIGINT AS nb_valides,
       first(valeur ORDER BY n DESC, valeur) FILTER (valeur IS NOT NULL AND NOT readable) AS exemple
FROM texts
GROUP BY ALL
