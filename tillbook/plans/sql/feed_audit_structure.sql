SELECT 'raw_client' AS subject, 'surplus_rows' AS metric, count(*) - count(DISTINCT raw_client) AS nombre
FROM raw_client
UNION ALL
SELECT 'raw_product_csv', 'surplus_rows', count(*) - count(DISTINCT raw_product_csv) FROM raw_product_csv
UNION ALL
SELECT 'raw_product_xml', 'surplus_rows', count(*) - count(DISTINCT raw_product_xml) FROM raw_product_xml
UNION ALL
SELECT 'raw_transactions', unnest(['surplus_rows', 'surplus_pairs']),
       unnest([count(*) - count(DISTINCT t), count(*) - count(DISTINCT (cart_id, product_id))])
FROM (SELECT * EXCLUDE (line_no, received_at) FROM raw_transactions) t
UNION ALL
SELECT table_name, 'surplus_keys', count(*) - count(DISTINCT [id]) FROM raw_keys GROUP BY table_name
UNION ALL
SELECT 'raw_transactions', 'unknown_clients', count(*)
FROM (SELECT client_id FROM raw_transactions EXCEPT SELECT client_id FROM raw_client)
UNION ALL
SELECT 'raw_transactions', 'unknown_products', count(*)
FROM (SELECT product_id FROM raw_transactions EXCEPT SELECT product_id FROM raw_catalog)
UNION ALL
SELECT 'raw_transactions', 'bad_line_totals', count(*) FROM judged_lines WHERE off_leniently
UNION ALL
SELECT 'raw_transactions', unnest(['multi_product_carts', 'multi_client_carts', 'multi_date_carts', 'bad_cart_totals']),
       unnest([count(*) FILTER (products > 1), count(*) FILTER (clients > 1), count(*) FILTER (dates > 1),
               count(*) FILTER (abs(stated_total - computed) > 0.01)])
FROM cart_facts
WHERE cart_id IS NOT NULL
