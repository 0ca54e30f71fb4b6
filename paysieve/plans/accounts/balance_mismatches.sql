SELECT record_id, side, account, round(expected, 2) AS expected_balance, new_balance AS reported_balance, is_fraud
FROM (
    SELECT *, old_balance + amount * if(side = 'sender', -1, 1) * if(pay_type = 'CASH_IN', -1, 1) AS expected
    FROM payment_sides
    WHERE isfinite(old_balance) AND isfinite(new_balance) AND (side = 'sender' OR (account LIKE 'M%') IS NOT TRUE)
)
WHERE abs(expected - new_balance) > 0.005
