SELECT t.record_id AS transfer_id, c.record_id AS cash_out_id, t.name_dest AS account,
    t.amount AS transfer_amount, c.amount AS cash_out_amount, (c.step - t.step)::INTEGER AS delay_steps, t.is_fraud
FROM bank_transfers AS t
JOIN finite_bank AS c ON c.name_orig = t.name_dest
WHERE c.pay_type = 'CASH_OUT' AND c.step - t.step BETWEEN 0 AND 24
    AND c.amount > 0 AND c.amount <= t.amount AND 10 * c.amount >= 9 * t.amount
QUALIFY row_number() OVER (PARTITION BY t.record_id ORDER BY c.step, c.record_id) = 1
