SELECT count(*) AS nombre_groupes, coalesce(sum(n), 0)::BIGINT AS nombre_lignes,
       nombre_lignes - nombre_groupes AS copies_en_trop
FROM (SELECT count(*) AS n FROM raw_transactions GROUP BY cart_id, product_id HAVING n > 1)
