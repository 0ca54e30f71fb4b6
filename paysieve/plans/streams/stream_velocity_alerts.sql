WITH sent AS (
    SELECT msg_partition, msg_offset, text['nameOrig'] AS name_orig, sent_at, transaction_amount
    FROM read_messages
    WHERE name_orig <> ''
)
SELECT own.msg_partition, own.msg_offset, name_orig,
    count(*) AS recent_count, sum(recent.transaction_amount) AS recent_amount
FROM sent AS own JOIN sent AS recent USING (name_orig)
WHERE recent.sent_at > own.sent_at - INTERVAL 1 HOUR AND recent.sent_at <= own.sent_at
GROUP BY ALL
HAVING recent_count >= 5
