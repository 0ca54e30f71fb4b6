SELECT to_timestamp((floor(epoch(sent_at) / 900) - quarters_back) * 900) AS window_start, data_source,
    count(*) AS transaction_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
    100 * fraud_count / transaction_count AS fraud_rate, sum(transaction_amount) AS total_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM read_messages)
GROUP BY 1, 2
