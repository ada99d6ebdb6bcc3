WITH missing AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'])
),
known_carts AS (
    FROM db_panier JOIN db_client USING (client_id) WHERE client_id NOT IN (FROM missing)
),
described AS (
    SELECT section, cle, count(*) AS nombre, sum(value) AS total,
           round(((1000 * sum(value))::HUGEINT // count(*)) * 0.001, 2) AS moyenne,
           min(value) AS minimum, max(value) AS maximum
    FROM (
        SELECT 'total' AS section, 'all' AS cle, cart_price AS value FROM db_panier
        UNION ALL SELECT 'jour', strftime(date, '%Y-%m-%d'), cart_price FROM db_panier
        UNION ALL SELECT 'mois', strftime(date, '%Y-%m'), cart_price FROM db_panier
        UNION ALL SELECT 'statut', status, cart_price FROM known_carts WHERE status NOT IN (FROM missing)
        UNION ALL SELECT 'top_client', client_id, cart_price FROM known_carts
        UNION ALL SELECT 'catalogue', product_source || '/' || currency_original, product_price_original FROM db_produit
        WHERE product_source NOT IN (FROM missing) AND currency_original NOT IN (FROM missing)
    )
    GROUP BY ALL
)
SELECT section, cle, nombre, NULL::BIGINT AS quantite_vendue,
       if(section = 'catalogue', NULL, total) AS chiffre_affaires,
       if(section = 'jour', sum(total) OVER (PARTITION BY section ORDER BY cle), NULL) AS ca_cumule,
       moyenne, minimum, maximum
FROM described
QUALIFY section != 'top_client' OR row_number() OVER (PARTITION BY section ORDER BY total DESC, cle) <= 10
UNION ALL BY NAME (
    SELECT 'top_produit' AS section, product_id AS cle,
           count(DISTINCT cart_id) FILTER (cart_id NOT IN (FROM missing)) AS nombre,
           sum(amount) AS quantite_vendue, sum(products_price) AS chiffre_affaires
    FROM db_ligne_panier JOIN db_produit USING (product_id)
    WHERE product_id NOT IN (FROM missing)
    GROUP BY product_id
    ORDER BY quantite_vendue DESC, cle
    LIMIT 10
)
UNION ALL BY NAME (
    SELECT 'dimensions' AS section, 'CLIENT' AS cle, count(*) AS nombre FROM db_client
    UNION ALL SELECT 'dimensions', 'PRODUIT', count(*) FROM db_produit
    UNION ALL SELECT 'dimensions', 'PANIER', count(*) FROM db_panier
    UNION ALL SELECT 'dimensions', 'LIGNE_PANIER', count(*) FROM db_ligne_panier
)
