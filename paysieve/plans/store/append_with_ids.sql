SELECT (SELECT coalesce(max(id), 0) FROM stored_transactions)
        + row_number() OVER (ORDER BY data_source = 'bank_sim', record_id) AS id,
    transaction_time, transaction_amount, is_fraud, data_source
FROM both_feeds
