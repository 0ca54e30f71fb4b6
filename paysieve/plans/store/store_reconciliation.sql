WITH detail AS (
    SELECT {processed_date: processed_date, is_fraud: is_fraud, data_source: data_source} AS day,
        count(*) FILTER (isfinite(transaction_time)) AS n, coalesce(sum(amount), 0) AS total
    FROM detail_rows
    GROUP BY ALL
), logged AS (
    SELECT {processed_date: processed_date, is_fraud: is_fraud, data_source: data_source} AS day,
        coalesce(sum(transaction_count), 0)::BIGINT AS n, coalesce(sum(total_amount), 0) AS total
    FROM summary_rows
    GROUP BY ALL
)
SELECT unnest(day),
    CASE
        WHEN logged.n IS NULL THEN 'detail_only'
        WHEN detail.n IS NULL THEN 'summary_only'
        WHEN detail.n <> logged.n OR abs(detail.total - logged.total) > 0.005 + abs(detail.total) * 1e-9 THEN 'mismatch'
    END AS status,
    coalesce(detail.n, 0) AS detail_count, coalesce(detail.total, 0) AS detail_total,
    coalesce(logged.n, 0) AS summary_count, coalesce(logged.total, 0) AS summary_total
FROM detail FULL JOIN logged USING (day)
WHERE status IS NOT NULL
