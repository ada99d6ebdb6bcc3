SELECT * FROM (
    SELECT line_no, trsx_id, cart_id, client_id, product_id,
           client_id IS NOT NULL AND NOT EXISTS (FROM raw_client c WHERE c.client_id = l.client_id) AS unknown_client,
           product_id IS NOT NULL AND NOT EXISTS (FROM raw_catalog p WHERE p.product_id = l.product_id)
               AS unknown_product
    FROM raw_transactions l
)
WHERE unknown_client OR unknown_product
