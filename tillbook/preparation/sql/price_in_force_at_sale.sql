SELECT line_no, l.product_id, date, price, product_price, price_date,
       CASE WHEN price IS NULL OR product_price IS NULL THEN 'unknown'
            WHEN abs(price::DECIMAL(28, 2) - product_price)
                 <= 0.00000001 + 0.00001 * product_price::DECIMAL(28, 2) THEN 'same'
            WHEN price < product_price THEN 'below'
            ELSE 'above' END AS verdict
FROM typed_lines l
LEFT JOIN (FROM typed_catalog WHERE product_source = 'INTERNE' AND product_price > 0) c
       ON c.product_id = l.product_id AND price_date <= date
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY price_date DESC, product_price DESC) = 1
