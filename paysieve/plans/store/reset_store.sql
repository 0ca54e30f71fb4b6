WITH declared (table_name, rows_before, columns) AS (
    SELECT 'stored_transactions', count(*),
        ['id bigint', 'transaction_time double', 'transaction_amount double', 'is_fraud int', 'data_source string',
            'processed_timestamp timestamp', 'processed_hour int', 'processed_day int', 'avg_amount_by_source double',
            'amount_to_avg_ratio double', 'fraud_score double']
    FROM stored_transactions
    UNION ALL
    SELECT 'stored_summaries', count(*),
        ['id bigint', 'is_fraud int', 'data_source string', 'total_amount double', 'transaction_count bigint',
            'avg_fraud_score double', 'batch_id bigint', 'processed_timestamp timestamp']
    FROM stored_summaries
)
SELECT table_name, generate_subscripts(columns, 1)::INTEGER AS position,
    split_part(unnest(columns), ' ', 1) AS column_name, split_part(unnest(columns), ' ', 2) AS data_type,
    rows_before, 0::BIGINT AS rows_after
FROM declared
