WITH accepted AS (
    FROM (SELECT DISTINCT * FROM typed_clients WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY client_id) = 1
),
changed AS (FROM accepted EXCEPT FROM db_client)
SELECT *, if(client_id IN (SELECT client_id FROM db_client), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM db_client ANTI JOIN changed USING (client_id)
