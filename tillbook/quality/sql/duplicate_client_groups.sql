SELECT *, min(client_id) OVER person AS groupe_id, count(*) OVER person AS nombre_ids
FROM (
    SELECT DISTINCT client_id, lower(trim(regexp_replace(name, '[[:space:]]+', ' ', 'g'), ' ')) AS nom_normalise,
           age, sexe
    FROM typed_clients
    WHERE client_id IS NOT NULL AND nom_normalise <> '' AND age IS NOT NULL AND sexe IS NOT NULL
)
WINDOW person AS (PARTITION BY nom_normalise, age, sexe)
QUALIFY nombre_ids > 1
