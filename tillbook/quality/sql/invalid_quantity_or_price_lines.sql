SELECT line_no, trsx_id, cart_id, product_id, amount, price, bad_amount, bad_price
FROM judged_lines
WHERE bad_amount OR bad_price
