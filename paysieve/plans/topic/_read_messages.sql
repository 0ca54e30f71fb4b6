-- Every message, with its present fields by name and its standard columns.
SELECT *,
    document IS NOT NULL AS is_readable,
    coalesce(n['Time'], whole['step'], 0) AS transaction_time,
    coalesce(n['Amount'], n['bank_amount'], n['amount'], 0) AS transaction_amount,
    coalesce(whole['Class'], whole['isFraud'], 0) AS is_fraud,
    text['data_source'] AS data_source
FROM topic_messages
LEFT JOIN readable_bodies USING (msg_partition, msg_offset)
LEFT JOIN (
    SELECT msg_partition, msg_offset,
        map_from_entries(list((field_name, value_text))) AS text,
        map_from_entries(list((field_name, number))) AS n,
        map_from_entries(list((field_name, if(number = trunc(number), try_cast(number AS INTEGER), NULL)))) AS whole
    FROM message_members
    GROUP BY ALL
) USING (msg_partition, msg_offset)
