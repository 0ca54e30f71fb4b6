WITH RECURSIVE neighbours (account, other) AS (
    SELECT name_orig, name_dest FROM bank_transfers UNION SELECT name_dest, name_orig FROM bank_transfers
), labelled (account, component) USING KEY (account) AS (
    SELECT DISTINCT account, account FROM neighbours
    UNION ALL
    SELECT neighbours.other, min(changed.component)
    FROM labelled AS changed
    JOIN neighbours USING (account)
    JOIN recurring.labelled AS known ON known.account = neighbours.other AND changed.component < known.component
    GROUP BY neighbours.other
)
SELECT account, component, count(*) OVER (PARTITION BY component) AS account_count, transfer_count, fraud_count
FROM labelled
JOIN (
    SELECT component, count(*) AS transfer_count, count(*) FILTER (is_fraud = 1) AS fraud_count
    FROM bank_transfers JOIN labelled ON account = name_orig
    GROUP BY component
) USING (component)
