WITH dated AS (
    SELECT * FROM typed_catalog
    WHERE product_id IS NOT NULL AND price_date IS NOT NULL AND product_price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id, price_date ORDER BY currency_original, product_price DESC) = 1
),
starts AS (
    SELECT * FROM dated
    WINDOW w AS (PARTITION BY product_id ORDER BY price_date)
    QUALIFY product_price IS DISTINCT FROM lag(product_price) OVER w
         OR currency_original <> lag(currency_original) OVER w
)
SELECT product_id, price_date AS valid_from,
       lead(price_date) OVER (PARTITION BY product_id ORDER BY price_date) AS valid_to,
       product_price AS product_price_original, currency_original
FROM starts
