SELECT is_fraud, data_source, count(*) AS transaction_count,
    sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM (
    SELECT is_fraud, data_source, amount FROM detail_rows
    UNION ALL
    SELECT is_fraud, data_source, transaction_amount FROM read_messages
)
GROUP BY ALL
