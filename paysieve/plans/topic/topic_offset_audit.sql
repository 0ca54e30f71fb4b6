SELECT msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gap_count,
    count(*) FILTER (lateness > 600) AS late_count,
    max(lateness) AS max_lateness_s
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER arrival - 1 AS skipped,
        (epoch_us(max(sent_at) OVER arrival) - epoch_us(sent_at)) / 1e6 AS lateness
    FROM topic_messages
    WINDOW arrival AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY ALL
