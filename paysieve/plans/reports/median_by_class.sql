SELECT is_fraud, count(*) AS value_count, median(amount) AS median_amount
FROM detail_rows
WHERE amount IS NOT NULL
GROUP BY ALL
