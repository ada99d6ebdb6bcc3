SELECT jour, nombre_lignes, 5 - failed - warned AS controles_conformes, failed AS controles_anomalie,
       warned AS controles_avertissement, if(failed = 0, 'SUCCÈS', 'ÉCHEC') AS statut
FROM (
    SELECT received_at::DATE AS jour, count(*) AS nombre_lignes,
           (count(DISTINCT trsx_id) < count(*))::INTEGER + bool_or(bad_amount)::INTEGER
               + bool_or(bad_price)::INTEGER + bool_or(off_strictly)::INTEGER AS failed,
           bool_or(date IS DISTINCT FROM received_at::DATE)::INTEGER AS warned
    FROM judged_lines
    GROUP BY jour
)
