WITH kept AS (
    FROM (FROM judged_lines QUALIFY NOT bool_or(incomplete) OVER (PARTITION BY cart_id))
    QUALIFY line_no = max(line_no) OVER (PARTITION BY trsx_id)
),
carts AS (
    SELECT cart_id, date, cart_price, client_id,
           if(cart_id IN (SELECT cart_id FROM db_panier), 'replaced', 'inserted') AS action
    FROM kept
    QUALIFY line_no = min(line_no) OVER (PARTITION BY cart_id)
    UNION ALL
    SELECT *, 'kept' FROM db_panier ANTI JOIN kept USING (cart_id)
),
lines AS (
    SELECT cart_id, products_price FROM kept
    UNION ALL
    SELECT cart_id, products_price FROM db_ligne_panier
    WHERE cart_id NOT IN (SELECT cart_id FROM kept) AND trsx_id NOT IN (SELECT trsx_id FROM kept)
)
SELECT cart_id, date, cart_price, client_id, count(products_price) AS nombre_lignes,
       coalesce(sum(products_price), 0) AS total_lignes, action
FROM carts LEFT JOIN lines USING (cart_id)
GROUP BY ALL
