SELECT is_fraud, data_source, count(*) AS detail_count, sum(transaction_amount) AS detail_total,
    count(*) AS summary_count, sum(transaction_amount) AS summary_total
FROM read_messages
GROUP BY ALL
