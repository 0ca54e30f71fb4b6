SELECT a.record_id AS first_id, b.record_id AS second_id, c.record_id AS third_id,
    a.name_orig AS account_a, b.name_orig AS account_b, c.name_orig AS account_c,
    (c.step - a.step)::INTEGER AS span_steps,
    if(a.is_fraud = 1, 1, 0) + if(b.is_fraud = 1, 1, 0) + if(c.is_fraud = 1, 1, 0) AS fraud_count
FROM bank_transfers AS a
JOIN bank_transfers AS b ON b.name_orig = a.name_dest
JOIN bank_transfers AS c ON c.name_orig = b.name_dest AND c.name_dest = a.name_orig
WHERE (a.step, a.record_id) < (b.step, b.record_id) AND (b.step, b.record_id) < (c.step, c.record_id)
    AND c.step - a.step <= 72
