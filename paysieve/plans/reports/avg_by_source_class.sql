SELECT data_source, is_fraud, CASE is_fraud WHEN 0 THEN 'Non-Fraud' WHEN 1 THEN 'Fraud' END AS fraud_label,
    avg(amount) AS avg_amount
FROM detail_rows
GROUP BY ALL
