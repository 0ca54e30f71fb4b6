WITH feed AS (
    SELECT {step: step, names: [pay_type, name_orig, name_dest], amount: amount} AS payment, count(*) AS f
    FROM finite_bank
    GROUP BY ALL
), sent AS (
    SELECT {
        step: whole['step'],
        names: [text['type'], text['nameOrig'], text['nameDest']],
        amount: coalesce(n['bank_amount'], n['amount'])
    } AS payment, count(*) AS m
    FROM read_messages
    WHERE data_source = 'bank_sim'
    GROUP BY ALL
)
SELECT step, sum(f)::BIGINT AS feed_rows, sum(m)::BIGINT AS message_count,
    sum(greatest(f - m, 0))::BIGINT AS undelivered,
    sum(if(f > 0, greatest(m - f, 0), 0))::BIGINT AS surplus,
    sum(if(f = 0, m, 0))::BIGINT AS unmatched
FROM (SELECT payment['step'] AS step, coalesce(f, 0) AS f, coalesce(m, 0) AS m FROM feed FULL JOIN sent USING (payment))
GROUP BY ALL
