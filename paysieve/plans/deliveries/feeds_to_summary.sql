SELECT is_fraud, data_source, count(*) AS transaction_count,
    sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM (
    SELECT data_source,
        coalesce(n[if(data_source = 'bank_sim', 'isFraud', 'Class')], 0)::INTEGER AS is_fraud,
        coalesce(n[if(data_source = 'bank_sim', 'amount', 'Amount')], 0) AS amount
    FROM sound_lines
)
GROUP BY ALL
