SELECT record_id, side, account, lag(record_id) OVER ledger AS previous_record_id,
    lag(new_balance) OVER ledger AS previous_balance, old_balance AS opening_balance
FROM payment_sides
WHERE step IS NOT NULL AND account <> '' AND account NOT LIKE 'M%' AND isfinite(old_balance) AND isfinite(new_balance)
WINDOW ledger AS (PARTITION BY account ORDER BY step, record_id, side DESC)
QUALIFY abs(opening_balance - previous_balance) > 0.005
