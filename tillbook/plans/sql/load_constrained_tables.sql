WITH candidate_rows AS (
    SELECT 'CLIENT' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM db_client
    UNION ALL SELECT 'PRODUIT', [UNPACK(COLUMNS(*)::VARCHAR)] FROM edited_produit
    UNION ALL SELECT 'PANIER', [UNPACK(COLUMNS(*)::VARCHAR)] FROM db_panier
    UNION ALL SELECT 'LIGNE_PANIER', [UNPACK(COLUMNS(*)::VARCHAR)] FROM db_ligne_panier
),
counts AS (
    SELECT table_name, unnest(['not_null', 'primary_key']) AS contrainte,
           unnest([count(*) FILTER (list_count(cells) < len(cells)), count(cells[1]) - count(DISTINCT cells[1])])
               AS violations
    FROM unnest(['CLIENT', 'PRODUIT', 'PANIER', 'LIGNE_PANIER']) AS t (table_name)
    LEFT JOIN candidate_rows USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'PRODUIT', unnest(['price_positive', 'currency_domain', 'source_domain', 'source_currency']),
           unnest([count(*) FILTER (product_price_original <= 0),
                   count(*) FILTER (currency_original NOT IN ('EUR', 'USD')),
                   count(*) FILTER (product_source NOT IN ('INTERNE', 'EXTERNE')),
                   count(*) FILTER (product_source || '/' || currency_original NOT IN ('INTERNE/EUR', 'EXTERNE/USD'))])
    FROM edited_produit
    UNION ALL
    SELECT 'PANIER', 'client_exists', count(client_id) FROM db_panier ANTI JOIN db_client USING (client_id)
    UNION ALL
    SELECT 'LIGNE_PANIER', 'cart_exists', count(cart_id) FROM db_ligne_panier ANTI JOIN db_panier USING (cart_id)
    UNION ALL
    SELECT 'LIGNE_PANIER', 'product_exists', count(product_id)
    FROM db_ligne_panier ANTI JOIN edited_produit USING (product_id)
)
SELECT *, max(violations) OVER () = 0 AS loaded FROM counts
