SELECT account,
    count(*) FILTER (side = 'sender') AS sent_count,
    coalesce(sum(amount) FILTER (side = 'sender'), 0) AS sent_amount,
    count(*) FILTER (side = 'sender' AND is_fraud = 1) AS sent_frauds,
    count(*) FILTER (side = 'recipient') AS received_count,
    coalesce(sum(amount) FILTER (side = 'recipient'), 0) AS received_amount,
    count(*) FILTER (side = 'recipient' AND is_fraud = 1) AS received_frauds,
    count(DISTINCT other) FILTER (other NOT IN ('', account)) AS counterparties,
    min(step) AS first_step, max(step) AS last_step
FROM payment_sides
WHERE account <> ''
GROUP BY account
