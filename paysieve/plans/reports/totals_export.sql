SELECT is_fraud, data_source, count(*) AS count, sum(amount) AS total_amount FROM detail_rows GROUP BY ALL
