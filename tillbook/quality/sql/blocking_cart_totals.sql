SELECT cart_id, first_total AS cart_price, if(cart_id IS NULL, NULL, computed) AS cart_price_calcule,
       first_total - cart_price_calcule AS ecart
FROM cart_facts
WHERE coalesce(abs(ecart) > 0.00000001 + 0.00001 * abs(computed), true)
