SELECT *,
       round(((1000 * chiffre_affaires)::HUGEINT // nombre_paniers) * 0.001, 2) AS panier_moyen,
       round(10000 * nombre_clients / sum(nombre_clients) OVER ())::BIGINT * 0.01 AS part_clients_pct,
       round(10000 * chiffre_affaires / nullif(sum(chiffre_affaires) OVER (), 0))::BIGINT * 0.01 AS part_ca_pct
FROM (
    SELECT status, count(DISTINCT client_id) AS nombre_clients, count(*) AS nombre_paniers,
           sum(cart_price) AS chiffre_affaires
    FROM db_client JOIN db_panier USING (client_id)
    WHERE NOT list_has_any(
        [status, client_id, cart_id],
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']
    )
    GROUP BY status
)
