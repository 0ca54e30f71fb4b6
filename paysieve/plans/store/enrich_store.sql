SELECT id, data_source, amount AS transaction_amount,
    hour(processed_utc)::INTEGER AS processed_hour, day(processed_utc)::INTEGER AS processed_day,
    avg(amount) OVER source AS avg_amount_by_source,
    amount / nullif(avg(amount) OVER source, 0) AS amount_to_avg_ratio
FROM detail_rows
WINDOW source AS (PARTITION BY data_source)
