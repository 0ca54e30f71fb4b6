SELECT file_name, position, column_name,
    CASE
        WHEN count(line_no) = 0 THEN 'string'
        WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *')) = count(*) THEN 'bigint'
        WHEN count(number) = count(cell) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(line_no) - count(cell) AS missing_count
FROM (
    SELECT file_name, generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS column_name FROM feed_files
)
LEFT JOIN (FROM data_cells WHERE has_all_cells) USING (file_name, position, column_name)
GROUP BY file_name, position, column_name
