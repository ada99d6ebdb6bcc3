SELECT cohorte, strftime(date, '%Y-%m') AS mois, nombre_clients, count(DISTINCT client_id) AS nombre_acheteurs,
       sum(cart_price) AS chiffre_affaires,
       round(10000 * nombre_acheteurs / nombre_clients)::BIGINT * 0.01 AS part_acheteurs_pct
FROM (SELECT client_id, year(opening_date)::INTEGER AS cohorte, count(*) OVER (PARTITION BY cohorte) AS nombre_clients
      FROM db_client)
JOIN db_panier USING (client_id)
GROUP BY cohorte, mois, nombre_clients
