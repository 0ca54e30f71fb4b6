-- The AUC follows from the frauds' rank sum (Mann-Whitney), with tied values sharing their mean rank.
SELECT feature,
    count(x) FILTER (label = 1) AS fraud_count,
    avg(x) FILTER (label = 1) AS fraud_mean,
    stddev_samp(x) FILTER (label = 1) AS fraud_stddev,
    count(x) FILTER (label = 0) AS normal_count,
    avg(x) FILTER (label = 0) AS normal_mean,
    stddev_samp(x) FILTER (label = 0) AS normal_stddev,
    (avg(mean_rank) FILTER (label = 1) - (fraud_count + 1) / 2) / nullif(normal_count, 0) AS auc
FROM card_columns
LEFT JOIN (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM card_values
    WHERE label IN (0, 1)
) USING (feature)
WHERE feature <> 'is_fraud'
GROUP BY feature
