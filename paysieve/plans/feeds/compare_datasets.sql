PIVOT (
    SELECT dataset, unnest([1, 2, 3, 4, 5, 6]) AS position,
        unnest(['Total Transactions', 'Fraud Transactions', 'Fraud Rate (%)', 'Avg Amount', 'Min Amount', 'Max Amount'])
            AS metric,
        unnest([row_count, frauds, rate, mean, lowest, highest]) AS cell
    FROM feed_figures
) ON dataset IN ('card', 'bank', 'combined') USING first(cell)
