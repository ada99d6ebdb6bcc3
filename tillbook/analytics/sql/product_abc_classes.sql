SELECT * EXCLUDE (total),
       CASE WHEN chiffre_affaires_cumule - chiffre_affaires < 0.80 * total THEN 'A'
            WHEN chiffre_affaires_cumule - chiffre_affaires < 0.95 * total THEN 'B'
            ELSE 'C' END AS classe
FROM (
    SELECT *, row_number() OVER best_first AS rang, sum(chiffre_affaires) OVER best_first AS chiffre_affaires_cumule,
           sum(chiffre_affaires) OVER () AS total
    FROM (SELECT product_id, sum(products_price) AS chiffre_affaires FROM db_ligne_panier GROUP BY product_id)
    WINDOW best_first AS (ORDER BY chiffre_affaires DESC, product_id)
)
