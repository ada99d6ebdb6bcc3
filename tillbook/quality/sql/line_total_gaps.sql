SELECT line_no, trsx_id, cart_id, product_id, amount, price, products_price, computed AS products_price_calcule
FROM judged_lines
WHERE off_leniently
