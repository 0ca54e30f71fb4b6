SELECT data_source, is_fraud, count(id) AS transaction_count,
    100 * count(id) / sum(count(id)) OVER (PARTITION BY data_source) AS pct,
    (row_number() OVER (PARTITION BY data_source ORDER BY count(id) DESC, is_fraud NULLS LAST))::INTEGER AS position
FROM (
    SELECT data_source, is_fraud, id FROM stored_transactions
    UNION ALL
    SELECT DISTINCT data_source, unnest([0, 1]), NULL FROM stored_transactions
)
GROUP BY data_source, is_fraud
