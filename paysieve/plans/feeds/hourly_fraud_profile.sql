SELECT data_source, ((hours % 24 + 24) % 24)::INTEGER AS hour_of_day,
    count(*) AS transaction_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
    100 * fraud_count / transaction_count AS fraud_rate,
    coalesce(sum(transaction_amount), 0) AS total_amount,
    coalesce(sum(transaction_amount) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM (
    SELECT *, if(data_source = 'bank_sim', transaction_time - 1, floor(transaction_time / 3600)) AS hours
    FROM both_feeds
)
GROUP BY 1, 2
