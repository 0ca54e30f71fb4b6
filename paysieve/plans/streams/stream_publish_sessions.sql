SELECT data_source, session_start, max(sent_at) AS session_end, count(*) AS message_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count, sum(transaction_amount) AS total_amount
FROM (
    SELECT *, max(sent_at) FILTER (silence IS NULL OR silence > 600e6) OVER in_order AS session_start
    FROM (
        SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY data_source ORDER BY sent_at)) AS silence
        FROM read_messages
    )
    WINDOW in_order AS (PARTITION BY data_source ORDER BY sent_at)
)
GROUP BY ALL
