SELECT (row_number() OVER (ORDER BY is_fraud NULLS LAST, data_source NULLS LAST))::INTEGER AS position, is_fraud,
    CASE is_fraud WHEN 0 THEN 'Non-Fraud' WHEN 1 THEN 'Fraud' END AS fraud_label, data_source,
    count(*) AS transaction_count,
    sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM detail_rows
GROUP BY is_fraud, data_source
