-- The feeds with their declared types, and the model that they normalise into.
WITH typed_clients AS (
    SELECT client_id, name,
           if(regexp_full_match(age, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
              AND TRY_CAST(age AS DECIMAL(38, 19)) % 1 = 0,
              TRY_CAST(TRY_CAST(age AS DECIMAL(38, 19)) AS BIGINT), NULL) AS age,
           sexe,
           if(regexp_full_match(opening_date, '\d{4}-\d\d-\d\d') AND opening_date >= '0001',
              TRY_CAST(opening_date AS DATE), NULL) AS opening_date,
           status
    FROM raw_client
),
raw_catalog AS (
    SELECT *, 'EUR' AS currency_original, 'INTERNE' AS product_source FROM raw_product_csv
    UNION ALL BY NAME
    SELECT *, 'USD' AS currency_original, 'EXTERNE' AS product_source FROM raw_product_xml
),
typed_catalog AS (
    SELECT product_id, product_name,
           if(regexp_full_match(product_price, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'),
              TRY_CAST(product_price AS DECIMAL(18, 2)), NULL) AS product_price,
           currency_original,
           if(regexp_full_match(price_date, '\d{4}-\d\d-\d\d') AND price_date >= '0001',
              TRY_CAST(price_date AS DATE), NULL) AS price_date,
           product_source
    FROM raw_catalog
),
typed_lines AS (
    SELECT line_no, trsx_id,
           if(regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001',
              TRY_CAST(date AS DATE), NULL) AS date,
           client_id, cart_id, product_id,
           if(regexp_full_match(amount, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
              AND TRY_CAST(amount AS DECIMAL(38, 19)) % 1 = 0,
              TRY_CAST(TRY_CAST(amount AS DECIMAL(38, 19)) AS BIGINT), NULL) AS amount,
           if(regexp_full_match(price, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'),
              TRY_CAST(price AS DECIMAL(18, 2)), NULL) AS price,
           if(regexp_full_match(products_price, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'),
              TRY_CAST(products_price AS DECIMAL(18, 2)), NULL) AS products_price,
           if(regexp_full_match(cart_price, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*'),
              TRY_CAST(cart_price AS DECIMAL(18, 2)), NULL) AS cart_price,
           received_at
    FROM raw_transactions
),
judged_lines AS (
    SELECT *,
           amount * price::DECIMAL(38, 2) AS computed,
           NOT (trsx_id IS NOT NULL AND date IS NOT NULL AND client_id IS NOT NULL AND cart_id IS NOT NULL
                AND product_id IS NOT NULL AND computed IS NOT NULL AND products_price IS NOT NULL
                AND cart_price IS NOT NULL) AS incomplete,
           coalesce(amount <= 0, true) AS bad_amount,
           coalesce(price < 0, true) AS bad_price,
           coalesce(abs(products_price - computed) > 0.00000001 + 0.00001 * abs(computed), true) AS off_strictly,
           coalesce(abs(products_price - computed) > 0.01 + 0.00001 * abs(computed), true) AS off_leniently
    FROM typed_lines
),
cart_facts AS (
    SELECT cart_id,
           count(*) AS lines,
           count(DISTINCT product_id) AS products,
           count(DISTINCT client_id) AS clients,
           count(DISTINCT date) AS dates,
           count(DISTINCT cart_price) AS totals,
           first(cart_price ORDER BY line_no) AS first_total,
           first(cart_price ORDER BY line_no) FILTER (cart_price IS NOT NULL) AS stated_total,
           coalesce(sum(products_price), 0) AS computed
    FROM typed_lines
    GROUP BY cart_id
),
new_carts AS (
    SELECT cart_id, date, cart_price, client_id
    FROM typed_lines
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY line_no) = 1
),
new_lines AS (
    SELECT trsx_id, amount, price, products_price, cart_id, product_id FROM typed_lines
),
model_rows AS (
    SELECT 1 AS table_no, 'CLIENT' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM typed_clients
    UNION ALL SELECT 2, 'PRODUIT', [UNPACK(COLUMNS(*)::VARCHAR)] FROM typed_catalog
    UNION ALL SELECT 3, 'PANIER', [UNPACK(COLUMNS(*)::VARCHAR)] FROM new_carts
    UNION ALL SELECT 4, 'LIGNE_PANIER', [UNPACK(COLUMNS(*)::VARCHAR)] FROM new_lines
),
raw_cells AS (
    SELECT 'raw_client' AS dataset, colonne, valeur
    FROM raw_client UNPIVOT INCLUDE NULLS (valeur FOR colonne IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_product_csv', colonne, valeur
    FROM raw_product_csv UNPIVOT INCLUDE NULLS (valeur FOR colonne IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_product_xml', colonne, valeur
    FROM raw_product_xml UNPIVOT INCLUDE NULLS (valeur FOR colonne IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_transactions', colonne, valeur
    FROM raw_transactions UNPIVOT INCLUDE NULLS (valeur FOR colonne IN (COLUMNS(* EXCLUDE (line_no, received_at))))
),
raw_keys AS (
    SELECT 'raw_client' AS table_name, client_id AS id FROM raw_client
    UNION ALL SELECT 'raw_product_csv', product_id FROM raw_product_csv
    UNION ALL SELECT 'raw_product_xml', product_id FROM raw_product_xml
    UNION ALL SELECT 'catalog', product_id FROM raw_catalog
    UNION ALL SELECT 'raw_transactions', trsx_id FROM raw_transactions
)
