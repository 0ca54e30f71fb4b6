SELECT dataset, is_fraud, count(*) AS value_count, q1, median, q3,
    least(q1, min(amount) FILTER (amount >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(amount) FILTER (amount <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outliers
FROM (
    SELECT dataset, is_fraud, amount, quantile_cont(amount, 0.25) OVER box AS q1,
        quantile_cont(amount, 0.5) OVER box AS median, quantile_cont(amount, 0.75) OVER box AS q3
    FROM dataset_rows
    WHERE amount IS NOT NULL
    WINDOW box AS (PARTITION BY dataset, is_fraud)
)
GROUP BY dataset, is_fraud, q1, median, q3
