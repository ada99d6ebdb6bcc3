SELECT line_no, trsx_id, l.product_id, date, price_date, price, product_price
FROM typed_lines l JOIN typed_catalog c ON c.product_id IS NOT DISTINCT FROM l.product_id
WHERE date < price_date
