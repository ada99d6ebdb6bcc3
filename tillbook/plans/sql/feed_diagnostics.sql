WITH feed_rows AS (
    SELECT 'client_id' AS key, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM typed_clients
    UNION ALL
    SELECT 'product_id', [UNPACK(COLUMNS(* EXCLUDE (currency_original, product_source))::VARCHAR)] FROM typed_catalog
    UNION ALL
    SELECT 'trsx_id', [UNPACK(COLUMNS(* EXCLUDE (line_no, received_at))::VARCHAR)] FROM typed_lines
)
SELECT 'columns_with_nulls' AS metric, count(DISTINCT (key, place)) AS nombre
FROM (SELECT key, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM feed_rows)
WHERE cell IS NULL
UNION ALL
SELECT 'duplicate_rows', count(*) FROM (FROM feed_rows QUALIFY count(*) OVER (PARTITION BY key, cells) > 1)
UNION ALL
SELECT key || '_valid', (count(DISTINCT cells[1]) = count(cells))::BIGINT
FROM unnest(['client_id', 'product_id', 'trsx_id']) AS t (key) LEFT JOIN feed_rows USING (key)
GROUP BY key
UNION ALL
SELECT 'unknown_clients', count(client_id) FROM raw_transactions ANTI JOIN raw_client USING (client_id)
UNION ALL
SELECT 'unknown_products', count(product_id) FROM raw_transactions ANTI JOIN raw_catalog USING (product_id)
UNION ALL
SELECT unnest(['multi_client_carts', 'multi_date_carts', 'multi_total_carts', 'bad_cart_totals']),
       unnest([count(*) FILTER (clients > 1), count(*) FILTER (dates > 1), count(*) FILTER (totals > 1),
               count(*) FILTER (coalesce(abs(stated_total - computed) > 0.01 + 0.00001 * abs(computed), true))])
FROM cart_facts
WHERE cart_id IS NOT NULL
UNION ALL
SELECT unnest(['bad_amounts', 'bad_prices', 'bad_line_totals']),
       unnest([count(*) FILTER (bad_amount), count(*) FILTER (bad_price), count(*) FILTER (off_leniently)])
FROM judged_lines
UNION ALL
SELECT unnest(['catalog_price_gaps', 'sales_before_price_date']),
       unnest([
           count(*) FILTER (coalesce(
               abs(price::DECIMAL(28, 2) - product_price) > 0.01 + 0.00001 * abs(product_price::DECIMAL(28, 2)), true)),
           count(*) FILTER (date < price_date)
       ])
FROM typed_lines l LEFT JOIN typed_catalog c ON c.product_id IS NOT DISTINCT FROM l.product_id
