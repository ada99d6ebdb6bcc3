SELECT cart_id, stated_total AS cart_price, computed AS cart_price_calcule, stated_total - computed AS ecart
FROM cart_facts
WHERE cart_id IS NOT NULL AND coalesce(abs(ecart) > 0.01 + 0.00001 * abs(computed), true)
