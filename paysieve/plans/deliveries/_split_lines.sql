-- Every line that isn't a blank data line, with its unquoted cells.
SELECT file_name, line_no, line_text,
    CASE WHEN file_name LIKE 'card/%' THEN 'card' WHEN file_name LIKE 'bank/%' THEN 'bank' END AS feed,
    [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS text
    FROM feed_lines
    WHERE line_no = 1 OR trim(line_text, ' ') <> ''
)
