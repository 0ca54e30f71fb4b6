-- Every data line, with the reason why it can't be loaded or else null.
SELECT file_name, line_no,
    CASE
        WHEN feed IS NULL THEN 'unknown_feed'
        WHEN is_complete IS NOT TRUE THEN 'incomplete_file'
        WHEN len(cells) <> len(header) THEN 'cell_count'
        WHEN first_bad IS NOT NULL THEN 'bad_number'
    END AS reason,
    CASE WHEN reason = 'bad_number' THEN first_bad END AS bad_field,
    line_text
FROM split_lines
LEFT JOIN feed_files USING (file_name)
LEFT JOIN (
    SELECT file_name, line_no, arg_min(column_name, position) AS first_bad
    FROM data_cells JOIN feed_files USING (file_name)
    WHERE is_first_of_name AND cell IS NOT NULL AND list_contains(fields, column_name)
        AND column_name NOT IN ('type', 'nameOrig', 'nameDest')
        AND if(column_name IN ('Class', 'step', 'isFraud', 'isFlaggedFraud'), whole_number, number) IS NULL
    GROUP BY ALL
) USING (file_name, line_no)
WHERE line_no > 1
