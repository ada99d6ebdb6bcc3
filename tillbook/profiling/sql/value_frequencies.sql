SELECT colonne,
       row_number() OVER (PARTITION BY colonne ORDER BY count(*) DESC, valeur NULLS LAST)::INTEGER AS rang,
       valeur, count(*) AS nombre
FROM raw_cells
WHERE colonne IN ('sexe', 'status')
GROUP BY colonne, valeur
