-- The key figures of the card feed, the bank feed and both together.
SELECT dataset, count(record_id) AS row_count,
    coalesce(sum(is_fraud), 0)::BIGINT AS frauds, avg(is_fraud) * 100 AS rate,
    avg(transaction_amount) AS mean, min(transaction_amount) AS lowest, max(transaction_amount) AS highest,
    (quantile_disc(transaction_amount, 0.5) - quantile_disc(-transaction_amount, 0.5)) / 2 AS middle
FROM (
    VALUES ('card', 'kaggle_fraud'), ('bank', 'bank_sim'), ('combined', 'kaggle_fraud'), ('combined', 'bank_sim')
) AS datasets (dataset, data_source)
LEFT JOIN both_feeds USING (data_source)
GROUP BY dataset
