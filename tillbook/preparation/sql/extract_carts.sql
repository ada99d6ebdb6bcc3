SELECT * FROM new_carts
