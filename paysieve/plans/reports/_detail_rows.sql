-- The stored rows, with their finite amount and their processing time in UTC.
SELECT *, if(isfinite(transaction_amount), transaction_amount, NULL) AS amount,
    timezone('UTC', processed_timestamp) AS processed_utc, processed_utc::DATE AS processed_date
FROM stored_transactions
