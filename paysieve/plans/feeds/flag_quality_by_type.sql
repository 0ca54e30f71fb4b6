SELECT grouping(pay_type) = 1 AS is_total, pay_type, count(*) AS transaction_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_flagged = 1) AS flagged_count,
    count(*) FILTER (is_fraud = 1 AND is_flagged = 1) AS caught_count,
    100 * fraud_count / nullif(transaction_count, 0) AS fraud_rate,
    caught_count / nullif(flagged_count, 0) AS flag_precision,
    caught_count / nullif(fraud_count, 0) AS flag_recall,
    coalesce(sum(amount) FILTER (is_fraud = 1 AND is_flagged IS DISTINCT FROM 1), 0) AS missed_amount
FROM finite_bank
GROUP BY ROLLUP (pay_type)
