SELECT is_fraud, fraud_label, count(id) AS transaction_count
FROM (VALUES (0, 'Non-Fraud'), (1, 'Fraud')) AS classes (is_fraud, fraud_label)
LEFT JOIN stored_transactions USING (is_fraud)
GROUP BY ALL
