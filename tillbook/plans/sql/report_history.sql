WITH runs AS (SELECT DISTINCT date_trunc('month', received_at) + INTERVAL 1 MONTH AS run_at FROM raw_transactions),
counts AS (
    SELECT strftime(run_at, '%Y-%m-%d %H:%M:%S') AS date_execution, unnest([18, 19, 20]) AS check_no,
           unnest([count(*) FILTER (bad_amount), count(*) FILTER (bad_price), count(*) FILTER (off_strictly)])
               AS nombre_anomalies
    FROM runs JOIN judged_lines ON received_at < run_at
    GROUP BY run_at
)
SELECT *, if(nombre_anomalies = 0, 'CONFORME', 'ANOMALIE') AS statut,
       nombre_anomalies - lag(nombre_anomalies) OVER (PARTITION BY check_no ORDER BY date_execution) AS variation
FROM counts
