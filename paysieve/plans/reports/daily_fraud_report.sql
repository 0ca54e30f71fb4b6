SELECT '20240325' AS report_date, section, is_fraud, data_source, unnest(metrics) AS metric, unnest(figures) AS figure
FROM (
    SELECT 'headline' AS section, NULL::INTEGER AS is_fraud, NULL::VARCHAR AS data_source,
        ['count', 'card', 'bank', 'frauds', 'fraud_rate'] AS metrics,
        [count(*), count(*) FILTER (data_source = 'kaggle_fraud'), count(*) FILTER (data_source = 'bank_sim'),
            coalesce(sum(is_fraud), 0), avg(is_fraud) * 100] AS figures
    FROM detail_rows
    UNION ALL
    SELECT 'summary', is_fraud, data_source, ['count', 'total', 'avg', 'min', 'max'],
        [count(*), sum(amount), avg(amount), min(amount), max(amount)]
    FROM detail_rows
    GROUP BY is_fraud, data_source
    UNION ALL
    SELECT 'classes', is_fraud, NULL, ['count', 'median'], [count(id), median(amount)]
    FROM (VALUES (0), (1)) AS classes (is_fraud) LEFT JOIN detail_rows USING (is_fraud)
    GROUP BY is_fraud
    UNION ALL
    SELECT 'sources', NULL, data_source, ['count', 'pct'], [count(*), 100 * count(*) / sum(count(*)) OVER ()]
    FROM detail_rows
    GROUP BY data_source
)
