SELECT strftime(date, '%Y-%m') AS mois, currency_original, count(*) AS nombre_lignes,
       count(*) - count(rate) AS lignes_sans_taux, sum(products_price) AS chiffre_affaires,
       coalesce(sum(products_price) FILTER (rate IS NULL), 0) AS montant_sans_taux,
       coalesce(sum(round(products_price::DECIMAL(28, 2) * rate, 2)), 0) AS chiffre_affaires_eur
FROM (
    SELECT date, currency_original, products_price,
           CASE WHEN currency_original = 'EUR' THEN 1.0
                WHEN currency_original != 'USD' THEN NULL
                WHEN date >= '2025-09-22' THEN 0.8560
                WHEN date >= '2025-06-11' THEN 0.8815
                WHEN date >= '2025-03-17' THEN 0.9240
                WHEN date >= '2025-01-06' THEN 0.9625
           END AS rate
    FROM db_ligne_panier JOIN db_panier USING (cart_id) JOIN db_produit USING (product_id)
)
GROUP BY ALL
