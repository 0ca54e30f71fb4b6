SELECT *, 100 * fraud_count / nullif(transaction_count, 0) AS fraud_rate
FROM (
    SELECT date_trunc('week', processed_date)::DATE AS week_start, data_source,
        coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count,
        coalesce(sum(total_amount), 0) AS total_amount,
        coalesce(sum(transaction_count) FILTER (is_fraud = 1), 0)::BIGINT AS fraud_count,
        coalesce(sum(total_amount) FILTER (is_fraud = 1), 0) AS fraud_amount
    FROM (SELECT DISTINCT * EXCLUDE (id) FROM summary_rows)
    GROUP BY 1, 2
)
