SELECT * EXCLUDE (received_at), count(*) OVER twins AS copies, min(line_no) OVER twins AS first_line_no
FROM typed_lines
WINDOW twins AS (PARTITION BY trsx_id, date, client_id, cart_id, product_id, amount, price, products_price, cart_price)
QUALIFY copies > 1
