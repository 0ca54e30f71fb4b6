WITH RECURSIVE reached USING KEY (record_id) AS (
    SELECT record_id, name_orig, name_dest, step, 0 AS hops, record_id AS origin_id
    FROM bank_transfers
    WHERE is_fraud = 1 AND step IS NOT NULL
    UNION ALL
    SELECT y.record_id, y.name_orig, y.name_dest, y.step, x.hops + 1, min(x.origin_id)
    FROM reached AS x
    JOIN bank_transfers AS y ON y.name_orig = x.name_dest AND y.step - x.step BETWEEN 0 AND 24
    WHERE y.record_id NOT IN (SELECT record_id FROM recurring.reached)
    GROUP BY ALL
)
SELECT record_id, name_orig, name_dest, hops, origin_id FROM reached
