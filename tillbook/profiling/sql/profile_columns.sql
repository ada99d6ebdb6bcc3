SELECT dataset, colonne, 'string' AS type, count(*) AS nb_lignes,
       count(*) - count(valeur) AS nb_valeurs_nulles,
       ((20000 * nb_valeurs_nulles + nb_lignes) // (2 * nb_lignes)) * 0.01 AS taux_valeurs_nulles_pct,
       count(DISTINCT [valeur]) AS nb_valeurs_uniques
FROM raw_cells
GROUP BY dataset, colonne
