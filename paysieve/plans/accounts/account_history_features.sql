SELECT record_id,
    CASE WHEN has_sender THEN count(*) OVER sender_recent END AS sender_recent_count,
    CASE WHEN has_sender THEN coalesce(sum(amount) OVER sender_recent, 0) END AS sender_recent_amount,
    CASE WHEN has_sender THEN hour - max(hour) OVER sender_past END AS sender_idle_steps,
    CASE WHEN has_recipient THEN count(*) OVER recipient_recent END AS recipient_recent_count,
    CASE WHEN has_recipient THEN count(*) FILTER (is_fraud = 1) OVER recipient_past END AS recipient_prior_frauds
FROM (
    SELECT *, step::BIGINT AS hour,
        step IS NOT NULL AND name_orig <> '' AS has_sender, step IS NOT NULL AND name_dest <> '' AS has_recipient
    FROM finite_bank
)
WINDOW sender_recent AS (PARTITION BY name_orig ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
    sender_past AS (PARTITION BY name_orig ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    recipient_recent AS (PARTITION BY name_dest ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
    recipient_past AS (PARTITION BY name_dest ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
