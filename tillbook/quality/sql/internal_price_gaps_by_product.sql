WITH pairs AS (
    SELECT l.product_id, price::DECIMAL(28, 2) - product_price AS difference,
           coalesce(abs(difference) > 0.00000001 + 0.00001 * abs(product_price::DECIMAL(28, 2)), true) AS gap
    FROM typed_lines l JOIN typed_catalog c ON c.product_id IS NOT DISTINCT FROM l.product_id
    WHERE product_source = 'INTERNE'
)
SELECT product_id, count(*) AS nombre_comparaisons, count(*) FILTER (gap) AS nombre_ecarts,
       count(*) FILTER (gap AND difference < 0) AS ecarts_dessous,
       count(*) FILTER (gap AND difference > 0) AS ecarts_dessus
FROM pairs
GROUP BY product_id
HAVING nombre_ecarts > 0
