SELECT strftime(date, '%Y-%m') AS mois, count(*) AS nombre_paniers, sum(cart_price) AS chiffre_affaires,
       round(((1000 * sum(cart_price))::HUGEINT // count(*)) * 0.001, 2) AS panier_moyen
FROM db_panier
GROUP BY mois
