SELECT msg_partition, msg_offset, data_source,
    CASE
        WHEN is_fraud = 1 THEN 'labelled'
        WHEN whole['isFlaggedFraud'] = 1 THEN 'flagged'
        WHEN transaction_amount / baseline > 10 THEN 'large'
    END AS reason,
    transaction_amount, transaction_amount / baseline AS amount_to_avg_ratio
FROM read_messages
LEFT JOIN (
    SELECT data_source, avg(amount) AS baseline FROM detail_rows GROUP BY ALL HAVING baseline > 0
) USING (data_source)
WHERE reason IS NOT NULL
