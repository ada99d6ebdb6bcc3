SELECT client_id, name, status, count(*) AS nombre_paniers, sum(cart_price) AS chiffre_affaires,
       round(((1000 * sum(cart_price))::HUGEINT // count(*)) * 0.001, 2) AS panier_moyen,
       row_number() OVER (ORDER BY chiffre_affaires DESC, client_id)::INTEGER AS rang
FROM db_client JOIN db_panier USING (client_id)
GROUP BY client_id, name, status
QUALIFY rang <= 10
