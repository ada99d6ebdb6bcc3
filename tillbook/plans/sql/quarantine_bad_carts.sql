WITH marked AS (
    SELECT *, line_no > min(line_no) OVER (
        PARTITION BY trsx_id, date, client_id, cart_id, product_id, amount, price, products_price, cart_price
    ) AS resent
    FROM judged_lines
),
remaining AS (
    SELECT *, count(*) OVER (PARTITION BY trsx_id) > 1 AS repeated,
           client_id IN (SELECT client_id FROM raw_client)
           AND product_id IN (SELECT product_id FROM raw_catalog) AS known
    FROM marked
    WHERE NOT resent AND cart_id IS NOT NULL
),
verdicts AS (
    SELECT cart_id,
           CASE WHEN bool_or(incomplete) THEN 'missing'
                WHEN bool_or(repeated) THEN 'repeated_key'
                WHEN bool_or(known IS NOT TRUE) THEN 'unknown_reference'
                WHEN bool_or(bad_amount OR bad_price) THEN 'bad_value'
                WHEN count(DISTINCT (client_id, date, cart_price)) > 1 THEN 'inconsistent'
                WHEN bool_or(off_strictly)
                     OR abs(max(cart_price) - sum(products_price)) > 0.00000001 + 0.00001 * abs(sum(products_price))
                THEN 'bad_total' END AS fault
    FROM remaining
    GROUP BY cart_id
)
SELECT line_no, cart_id, motif IS NULL AS accepted, motif
FROM (
    SELECT *, CASE WHEN resent THEN 'resent' WHEN cart_id IS NULL THEN 'no_cart' ELSE fault END AS motif
    FROM marked LEFT JOIN verdicts USING (cart_id)
)
