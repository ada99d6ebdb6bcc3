SELECT date, count(*) AS nombre_paniers, sum(cart_price) AS chiffre_affaires_journalier,
       sum(sum(cart_price)) OVER (ORDER BY date) AS chiffre_affaires_cumule
FROM db_panier
GROUP BY date
