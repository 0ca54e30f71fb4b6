SELECT account, balance, step, count(*) OVER (PARTITION BY account) AS report_count
FROM (
    SELECT *, whole['step'] AS step, unnest([1, 2]) AS side, unnest([text['nameOrig'], text['nameDest']]) AS account,
        unnest([n['newbalanceOrig'], n['newbalanceDest']]) AS balance
    FROM read_messages
)
WHERE step IS NOT NULL AND balance IS NOT NULL AND account <> '' AND account NOT LIKE 'M%'
QUALIFY row_number() OVER (PARTITION BY account ORDER BY (step, sent_at, msg_partition, msg_offset, side) DESC) = 1
