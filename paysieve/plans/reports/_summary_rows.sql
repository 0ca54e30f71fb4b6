-- The logged summaries, with finite numbers only and their processing date in UTC.
SELECT * REPLACE (
        if(isfinite(total_amount), total_amount, NULL) AS total_amount,
        if(isfinite(avg_fraud_score), avg_fraud_score, NULL) AS avg_fraud_score
    ),
    timezone('UTC', processed_timestamp)::DATE AS processed_date
FROM stored_summaries
