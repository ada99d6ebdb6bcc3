SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recence_jours DESC) - 1) // count(*) OVER ())::INTEGER AS score_r,
       (1 + 5 * (rank() OVER (ORDER BY nombre_paniers) - 1) // count(*) OVER ())::INTEGER AS score_f,
       (1 + 5 * (rank() OVER (ORDER BY chiffre_affaires) - 1) // count(*) OVER ())::INTEGER AS score_m
FROM (
    SELECT client_id, status, ((SELECT max(date) FROM db_panier) - max(date))::INTEGER AS recence_jours,
           count(*) AS nombre_paniers, sum(cart_price) AS chiffre_affaires
    FROM db_client JOIN db_panier USING (client_id)
    GROUP BY client_id, status
)
