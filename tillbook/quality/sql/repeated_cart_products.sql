SELECT *, row_number() OVER (ORDER BY cart_id NULLS LAST, product_id NULLS LAST, trsx_id NULLS LAST, line_no) AS rang
FROM (
    SELECT line_no, cart_id, product_id, trsx_id,
           count(*) OVER pair AS nombre_lignes, count(DISTINCT trsx_id) OVER pair AS nombre_trsx
    FROM raw_transactions
    WINDOW pair AS (PARTITION BY cart_id, product_id)
    QUALIFY nombre_lignes > 1
)
