-- The loadable lines, with their cells by header name.
SELECT file_name, line_no, if(feed = 'card', 'kaggle_fraud', 'bank_sim') AS data_source,
    map_from_entries(list((column_name, cell))) AS text,
    map_from_entries(list((column_name, number))) AS n
FROM data_cells JOIN judged_lines USING (file_name, line_no)
WHERE reason IS NULL AND is_first_of_name
GROUP BY ALL
