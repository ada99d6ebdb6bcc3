WITH attributes AS (
    SELECT client_id, unnest(['total', 'status', 'sexe', 'age_band', 'opening_year']) AS attribut,
           unnest(['all', status, sexe, (floor(age / 10)::BIGINT * 10)::VARCHAR,
                   strftime(opening_date, '%Y')]) AS valeur
    FROM db_client
),
carts AS (
    SELECT *, (SELECT sum(amount) FROM db_ligne_panier l WHERE l.cart_id = c.cart_id) AS units FROM db_panier c
)
SELECT attribut, valeur, count(DISTINCT client_id) AS nombre_clients, count(cart_id) AS nombre_paniers,
       coalesce(sum(units), 0)::BIGINT AS quantite_vendue, coalesce(sum(cart_price), 0) AS chiffre_affaires
FROM attributes LEFT JOIN carts USING (client_id)
GROUP BY ALL
