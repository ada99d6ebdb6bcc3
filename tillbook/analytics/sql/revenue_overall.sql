SELECT min(date) AS premiere_date, max(date) AS derniere_date, count(DISTINCT date) AS nombre_jours_avec_ventes,
       count(*) AS nombre_paniers, sum(cart_price) AS chiffre_affaires_total,
       round(((1000 * sum(cart_price))::HUGEINT // count(*)) * 0.001, 2) AS panier_moyen,
       min(cart_price) AS panier_minimum, max(cart_price) AS panier_maximum
FROM db_panier
