SELECT timezone('UTC', sent_at)::DATE AS sent_date, data_source,
    count(*) AS message_count,
    count(*) FILTER (NOT is_readable) AS unreadable,
    count(n['Amount']) AS amount_from_card,
    count(n['bank_amount']) FILTER (n['Amount'] IS NULL) AS amount_from_renamed,
    count(n['amount']) FILTER (n['Amount'] IS NULL AND n['bank_amount'] IS NULL) AS amount_from_bank,
    count(*) FILTER (n['Amount'] IS NULL AND n['bank_amount'] IS NULL AND n['amount'] IS NULL) AS amount_defaulted,
    count(*) FILTER (whole['Class'] IS NULL AND whole['isFraud'] IS NULL) AS label_defaulted,
    count(*) FILTER (n['Time'] IS NULL AND whole['step'] IS NULL) AS time_defaulted,
    count(*) FILTER (whole['Class'] <> whole['isFraud']) AS label_conflicts
FROM read_messages
GROUP BY ALL
