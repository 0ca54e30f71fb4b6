SELECT id, standing AS fraud_score,
    avg(standing) OVER (PARTITION BY processed_timestamp, is_fraud, data_source) AS avg_fraud_score
FROM (
    SELECT *, if(amount IS NULL, NULL, cume_dist() OVER by_amount) AS standing
    FROM detail_rows
    WINDOW by_amount AS (PARTITION BY data_source, amount IS NULL ORDER BY amount)
)
