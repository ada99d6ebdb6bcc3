SELECT colonne, count(*) AS nombre_paniers, avg(n) AS moyenne, stddev_samp(n) AS ecart_type, min(n) AS minimum,
       quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS mediane, quantile_cont(n, 0.75) AS q3,
       max(n) AS maximum, count(*) FILTER (n > 1) AS paniers_multiples
FROM (
    SELECT unnest(['product_id', 'client_id']) AS colonne, unnest([products, clients]) AS n
    FROM cart_facts WHERE cart_id IS NOT NULL
)
GROUP BY colonne
