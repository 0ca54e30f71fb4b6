-- The stored rows once as 'Combined' and once more under their feed's tag.
SELECT 'Combined' AS dataset, * FROM detail_rows
UNION ALL
SELECT data_source, * FROM detail_rows WHERE data_source IN ('kaggle_fraud', 'bank_sim')
