SELECT processed_timestamp, min(processed_timestamp) OVER (PARTITION BY payments) AS original_timestamp,
    len(payments) AS row_count
FROM (
    SELECT processed_timestamp,
        list_sort(list((transaction_time, transaction_amount, is_fraud, data_source))) AS payments
    FROM stored_transactions
    WHERE processed_timestamp IS NOT NULL
    GROUP BY ALL
)
QUALIFY original_timestamp < processed_timestamp
