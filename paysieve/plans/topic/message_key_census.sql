SELECT data_source, field_name, value_type AS json_type,
    count(*) AS message_count, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM read_messages JOIN message_members USING (msg_partition, msg_offset)
GROUP BY ALL
