WITH ranked AS (
    SELECT date_trunc('month', date) AS month, product_id, product_name, sum(amount)::BIGINT AS quantite_vendue,
           sum(products_price) AS chiffre_affaires,
           row_number() OVER (PARTITION BY month ORDER BY chiffre_affaires DESC, product_id) AS rang
    FROM db_ligne_panier JOIN db_panier USING (cart_id) JOIN db_produit USING (product_id)
    GROUP BY month, product_id, product_name
)
SELECT strftime(best.month, '%Y-%m') AS mois, best.* EXCLUDE (month), earlier.rang AS rang_precedent
FROM ranked best
LEFT JOIN ranked earlier ON earlier.product_id = best.product_id AND earlier.month + INTERVAL 1 MONTH = best.month
WHERE best.rang <= 10
