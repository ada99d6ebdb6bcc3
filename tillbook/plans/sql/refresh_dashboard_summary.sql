WITH kept AS (
    FROM (FROM judged_lines QUALIFY NOT bool_or(incomplete) OVER (PARTITION BY cart_id))
    QUALIFY line_no = max(line_no) OVER (PARTITION BY trsx_id)
),
published AS (
    SELECT trsx_id, cart_id, date, product_id, amount, products_price FROM db_ligne_panier JOIN db_panier USING (cart_id)
),
sales AS (
    SELECT 'before' AS state, * FROM published
    UNION ALL
    SELECT 'after', * FROM published
    WHERE cart_id NOT IN (SELECT cart_id FROM kept) AND trsx_id NOT IN (SELECT trsx_id FROM kept)
    UNION ALL
    SELECT 'after', trsx_id, cart_id, arg_min(date, line_no) OVER (PARTITION BY cart_id), product_id, amount,
           products_price
    FROM kept
),
summaries AS (
    SELECT state, strftime(date, '%Y-%m') AS mois, product_id, count(DISTINCT cart_id) AS carts, sum(amount) AS units,
           sum(products_price) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT mois, product_id, fresh.carts AS nombre_paniers, fresh.units AS quantite_vendue,
       fresh.revenue AS chiffre_affaires,
       CASE WHEN stale.carts IS NULL THEN 'inserted'
            WHEN (stale.carts, stale.units, stale.revenue) = (fresh.carts, fresh.units, fresh.revenue) THEN 'unchanged'
            ELSE 'updated'
       END AS action
FROM (FROM summaries WHERE state = 'after') fresh
LEFT JOIN (FROM summaries WHERE state = 'before') stale USING (mois, product_id)
