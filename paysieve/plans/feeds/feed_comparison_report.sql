PIVOT (
    SELECT dataset, unnest([1, 2, 3, 4, 5, 6]) AS position,
        unnest(['Total Transactions', 'Fraud Transactions', 'Fraud Rate (%)',
            'Avg Amount ($)', 'Median Amount ($)', 'Max Amount ($)']) AS metric,
        unnest([format('{:,}', row_count), format('{:,}', frauds), format('{:.4f}%', rate),
            format('${:.2f}', mean), format('${:.2f}', middle), format('${:.2f}', highest)]) AS cell
    FROM feed_figures
) ON dataset IN ('card', 'bank', 'combined') USING first(cell)
