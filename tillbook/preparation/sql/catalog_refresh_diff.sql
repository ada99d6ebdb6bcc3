WITH latest AS (
    SELECT * FROM typed_catalog
    WHERE product_id IS NOT NULL AND price_date IS NOT NULL AND product_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY price_date DESC, currency_original, product_price DESC
    ) = 1
)
SELECT product_id,
       CASE WHEN o.price_date IS NULL THEN 'added' WHEN n.price_date IS NULL THEN 'removed' ELSE 'changed' END
           AS changement,
       o.product_price_original AS old_price, o.currency_original AS old_currency, o.price_date AS old_price_date,
       n.product_price AS new_price, n.currency_original AS new_currency, n.price_date AS new_price_date
FROM db_produit o FULL JOIN latest n USING (product_id)
WHERE old_price IS DISTINCT FROM new_price OR old_currency <> new_currency OR old_price_date <> new_price_date
