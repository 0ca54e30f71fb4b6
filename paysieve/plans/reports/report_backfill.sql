SELECT strftime(covered_on, '%Y%m%d') AS report_date, is_fraud, data_source, count(*) AS transaction_count,
    sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM (
    SELECT is_fraud, data_source, amount,
        unnest(generate_series(processed_date, max(processed_date) OVER (), INTERVAL 1 DAY)) AS covered_on
    FROM detail_rows
)
GROUP BY ALL
