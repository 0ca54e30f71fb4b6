SELECT data_source, processed_date, (row_number() OVER (day ORDER BY amount DESC, id))::INTEGER AS position,
    id, transaction_amount, 100 * amount / sum(amount) OVER day AS loss_pct
FROM detail_rows
WHERE is_fraud = 1 AND amount > 0
WINDOW day AS (PARTITION BY data_source, processed_date)
QUALIFY position <= 10
