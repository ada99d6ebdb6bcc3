SELECT if(product_id IN missing, NULL, product_id) AS product_id,
       if(product_name IN missing, NULL, product_name) AS product_name,
       product_price_original,
       if(currency_original IN missing, NULL, currency_original) AS currency_original,
       price_date,
       if(product_source IN missing, NULL, product_source) AS product_source
FROM (
    SELECT *, ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
               '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS missing
    FROM db_produit
)
