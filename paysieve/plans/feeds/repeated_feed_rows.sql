SELECT data_source, list_min(ids) AS first_record_id, list_max(ids) AS last_record_id, len(ids) - 1 AS extra_copies,
    if(isfinite(amount), extra_copies * amount, NULL) AS extra_amount, is_fraud
FROM (
    SELECT 'kaggle_fraud' AS data_source, * EXCLUDE (record_id), list(record_id) AS ids FROM card_feed GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'bank_sim' AS data_source, * EXCLUDE (record_id), list(record_id) AS ids FROM bank_feed GROUP BY ALL
)
WHERE len(ids) > 1
