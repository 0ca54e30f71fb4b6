SELECT file_name, row_count,
    coalesce(len(header), 0)::INTEGER AS column_count,
    coalesce(array_to_string(header, ', '), '') AS column_names,
    coalesce(is_complete, false) AS is_complete
FROM (
    SELECT file_name, count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS row_count
    FROM feed_lines
    GROUP BY ALL
)
LEFT JOIN feed_files USING (file_name)
