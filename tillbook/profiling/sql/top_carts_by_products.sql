SELECT cart_id, products AS nombre_produits, row_number() OVER (ORDER BY products DESC, cart_id)::INTEGER AS rang
FROM cart_facts
WHERE cart_id IS NOT NULL
QUALIFY rang <= 10
