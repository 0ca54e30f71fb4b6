-- The decade is read off the digits of the amount's shortest decimal form.
WITH digits AS (
    SELECT *, regexp_extract(amount::VARCHAR, '^(\d+)\.?(0*)\d*(?:e(.+))?$', ['whole', 'zeros', 'exponent']) AS form
    FROM detail_rows
)
SELECT data_source,
    CASE sign(amount) WHEN 1 THEN 'positive' WHEN 0 THEN 'zero' WHEN -1 THEN 'negative' ELSE 'missing' END AS band,
    CASE WHEN amount > 0 THEN coalesce(
        try_cast(form.exponent AS INTEGER), if(form.whole = '0', -length(form.zeros), length(form.whole)) - 1
    )::INTEGER END AS decade,
    count(*) AS transaction_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
    100 * fraud_count / transaction_count AS fraud_rate,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY data_source) AS pct
FROM digits
GROUP BY 1, 2, 3
