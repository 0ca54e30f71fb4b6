SELECT DISTINCT data_source, transaction_amount AS threshold,
    count(*) OVER at_or_above AS alert_count,
    (sum(is_fraud) OVER at_or_above)::BIGINT AS caught_count,
    caught_count / alert_count AS alert_precision,
    caught_count / sum(is_fraud) OVER (PARTITION BY data_source) AS alert_recall
FROM both_feeds
WHERE transaction_amount IS NOT NULL AND is_fraud IN (0, 1)
WINDOW at_or_above AS (PARTITION BY data_source ORDER BY transaction_amount DESC)
QUALIFY is_fraud = 1
