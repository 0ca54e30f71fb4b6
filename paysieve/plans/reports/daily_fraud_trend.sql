WITH days AS (
    SELECT data_source, processed_date, count(*) AS transaction_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
        100 * fraud_count / transaction_count AS fraud_rate
    FROM detail_rows
    WHERE processed_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, fraud_rate / nullif(baseline_rate, 0) AS lift
FROM (
    SELECT today.*, 100 * sum(earlier.fraud_count) / sum(earlier.transaction_count) AS baseline_rate
    FROM days AS today
    LEFT JOIN days AS earlier ON earlier.data_source IS NOT DISTINCT FROM today.data_source
        AND today.processed_date - earlier.processed_date BETWEEN 1 AND 7
    GROUP BY ALL
)
