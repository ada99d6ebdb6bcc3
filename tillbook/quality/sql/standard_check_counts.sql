-- The anomalies that each of the standard checks counts.
WITH per_table AS (
    SELECT table_no,
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
           count(cells) - count(DISTINCT cells) AS surplus_rows,
           2 * count(cells) - count(DISTINCT cells[1:1]) - count(cells[1]) AS bad_keys
    FROM range(1, 5) AS t (table_no) LEFT JOIN model_rows USING (table_no)
    GROUP BY table_no
)
SELECT unnest([table_no, table_no + 4, table_no + 8]) AS check_no,
       unnest([null_cells, surplus_rows, bad_keys]) AS nombre_anomalies
FROM per_table
UNION ALL
SELECT 13, count(*) FROM new_carts n ANTI JOIN raw_client c ON c.client_id IS NOT DISTINCT FROM n.client_id
UNION ALL
SELECT 14, count(*) FROM new_lines l ANTI JOIN new_carts c ON c.cart_id IS NOT DISTINCT FROM l.cart_id
UNION ALL
SELECT 15, count(*) FROM new_lines l ANTI JOIN raw_catalog p ON p.product_id IS NOT DISTINCT FROM l.product_id
UNION ALL
SELECT unnest([16, 17, 21]),
       unnest([count(cart_id) FILTER (clients > 1),
               count(cart_id) FILTER (dates > 1),
               count(cart_id) FILTER (totals > 1)])
FROM cart_facts
UNION ALL
SELECT unnest([18, 19, 20]),
       unnest([count(*) FILTER (bad_amount), count(*) FILTER (bad_price), count(*) FILTER (off_strictly)])
FROM judged_lines
UNION ALL
SELECT 22, count(*) FROM cart_facts
WHERE cart_id IS NULL OR coalesce(abs(first_total - computed) > 0.00000001 + 0.00001 * abs(computed), true)
UNION ALL
SELECT unnest([23, 24, 25, 29]), 0
UNION ALL
SELECT 26, count(*) FROM typed_catalog WHERE coalesce(product_price, 0) <= 0
UNION ALL
SELECT unnest([27, 28]),
       unnest([
           count(*) FILTER (product_source = 'INTERNE' AND coalesce(
               abs(price::DECIMAL(28, 2) - product_price) > 0.00000001 + 0.00001 * abs(product_price::DECIMAL(28, 2)),
               true)),
           count(*) FILTER (date < price_date)
       ])
FROM typed_lines l JOIN typed_catalog c ON c.product_id IS NOT DISTINCT FROM l.product_id
