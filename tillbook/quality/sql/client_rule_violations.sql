SELECT client_id, colonne, valeur
FROM (
    SELECT client_id, unnest(['age', 'sexe', 'status', 'opening_date']) AS colonne,
           unnest([age, sexe, status, opening_date]) AS valeur,
           unnest([
               regexp_full_match(age, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                   AND TRY_CAST(age AS DECIMAL(38, 19)) IN (FROM range(121)),
               sexe IN ('F', 'M'),
               status IN ('active', 'inactive'),
               regexp_full_match(opening_date, '\d{4}-\d\d-\d\d') AND TRY_CAST(opening_date AS DATE) >= '0001-01-01'
           ]) AS sound
    FROM raw_client
)
WHERE sound IS NOT TRUE
