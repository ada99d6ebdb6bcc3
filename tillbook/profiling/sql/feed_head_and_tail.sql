SELECT side, row_number() OVER (PARTITION BY side ORDER BY line_no)::INTEGER AS rang, * EXCLUDE (side, received_at)
FROM (
    (SELECT 'head' AS side, * FROM raw_transactions ORDER BY line_no LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM raw_transactions ORDER BY line_no DESC LIMIT 5)
)
