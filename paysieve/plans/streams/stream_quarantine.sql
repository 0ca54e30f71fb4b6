SELECT msg_partition, msg_offset,
    CASE
        WHEN NOT is_readable THEN 'unreadable'
        WHEN (data_source IN ('kaggle_fraud', 'bank_sim')) IS NOT TRUE THEN 'unknown_source'
        WHEN coalesce(n['Amount'], n['bank_amount'], n['amount']) IS NULL THEN 'no_amount'
        WHEN coalesce(whole['Class'], whole['isFraud']) IS NULL THEN 'no_label'
        WHEN is_fraud NOT IN (0, 1) THEN 'bad_label'
        WHEN coalesce(n['Time'], whole['step']) IS NULL THEN 'no_time'
    END AS reason,
    octet_length(body)::INTEGER AS body_bytes
FROM read_messages
WHERE reason IS NOT NULL
