SELECT data_source, count(*) AS transaction_count, 100 * count(*) / sum(count(*)) OVER () AS pct,
    (row_number() OVER (ORDER BY count(*) DESC, data_source NULLS LAST))::INTEGER AS position
FROM stored_transactions
GROUP BY data_source
