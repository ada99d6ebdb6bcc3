WITH agreed AS (
    SELECT cart_id,
           if(count(DISTINCT date) = 1, any_value(date), NULL) AS date,
           if(count(DISTINCT client_id) = 1, any_value(client_id), NULL) AS client_id,
           if(count(DISTINCT cart_price) = 1, any_value(cart_price), NULL) AS cart_price
    FROM typed_lines
    GROUP BY cart_id
),
in_cents AS (
    SELECT *, (price::DECIMAL(38, 2) * 100)::HUGEINT AS unit, (products_price::DECIMAL(38, 2) * 100)::HUGEINT AS total
    FROM judged_lines
),
cells AS (
    SELECT line_no, unnest([
        ('trsx_id', line.trsx_id IS NULL, given.trsx_id, NULL::VARCHAR, 'none'),
        ('cart_id', line.cart_id IS NULL, given.cart_id, NULL, 'none'),
        ('product_id', line.product_id IS NULL, given.product_id, NULL, 'none'),
        ('date', line.date IS NULL, given.date, agreed.date::VARCHAR, 'cart'),
        ('client_id', line.client_id IS NULL, given.client_id, agreed.client_id, 'cart'),
        ('cart_price', line.cart_price IS NULL, given.cart_price, agreed.cart_price::VARCHAR, 'cart'),
        ('amount', line.amount IS NULL, given.amount,
         if(total % nullif(unit, 0) = 0, total // nullif(unit, 0), NULL)::VARCHAR, 'arithmetic'),
        ('price', line.price IS NULL, given.price,
         if(total % nullif(line.amount, 0) = 0, (total // nullif(line.amount, 0))::BIGINT * 0.01, NULL)::VARCHAR,
         'arithmetic'),
        ('products_price', line.products_price IS NULL, given.products_price,
         TRY_CAST(computed AS DECIMAL(18, 2))::VARCHAR, 'arithmetic')
    ]) AS cell
    FROM in_cents line
    JOIN raw_transactions given USING (line_no)
    LEFT JOIN agreed ON agreed.cart_id = line.cart_id
)
SELECT line_no, cell[1] AS colonne, cell[3] AS valeur_recue, cell[4] AS valeur,
       if(cell[4] IS NULL, 'none', cell[5]) AS origine
FROM cells
WHERE cell[2]
