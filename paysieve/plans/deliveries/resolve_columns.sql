WITH names (feed, column_name, role, preference) AS (
    VALUES ('card', 'Time', 'time', 1), ('card', 'Amount', 'amount', 1), ('card', 'Class', 'label', 1),
        ('bank', 'step', 'time', 1), ('bank', 'amount', 'amount', 1), ('bank', 'isFraud', 'label', 1)
    UNION ALL
    SELECT unnest(['card', 'bank']), *, 2
    FROM (VALUES ('transaction_time', 'time'), ('transaction_amount', 'amount'), ('is_fraud', 'label'))
)
SELECT file_name, line_no,
    first(number ORDER BY preference) FILTER (role = 'time') AS transaction_time,
    first(number ORDER BY preference) FILTER (role = 'amount') AS transaction_amount,
    first(whole_number ORDER BY preference) FILTER (role = 'label') AS is_fraud,
    if(feed = 'card', 'kaggle_fraud', 'bank_sim') AS data_source
FROM data_cells JOIN names USING (feed, column_name)
WHERE has_all_cells AND is_first_of_name
GROUP BY file_name, line_no, feed
HAVING count(DISTINCT role) = 3
