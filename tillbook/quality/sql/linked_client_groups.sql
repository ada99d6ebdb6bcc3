WITH RECURSIVE spokes AS (
    SELECT DISTINCT client_id, min(client_id) OVER (PARTITION BY cart_id) AS other
    FROM raw_transactions
    WHERE cart_id IS NOT NULL
    QUALIFY client_id <> other
),
links AS (FROM spokes UNION SELECT other, client_id FROM spokes),
reached AS (
    SELECT other AS client_id, other AS origin FROM spokes WHERE other NOT IN (SELECT client_id FROM spokes)
    UNION
    SELECT links.other, reached.origin FROM reached JOIN links USING (client_id)
),
labels AS (SELECT client_id, min(origin) AS groupe_id FROM reached GROUP BY client_id)
SELECT *, count(*) OVER (PARTITION BY groupe_id) AS nombre_clients FROM labels
