-- One row per data line and header cell. A missing cell is null.
SELECT *,
    CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(cell AS DOUBLE))
        THEN cell::DOUBLE END AS number,
    CASE WHEN number = trunc(number) THEN try_cast(number AS INTEGER) END AS whole_number
FROM (
    SELECT line.file_name, line.line_no, line.feed, position::INTEGER AS position,
        header.cells[position] AS column_name,
        list_position(header.cells, header.cells[position]) = position AS is_first_of_name,
        len(line.cells) = len(header.cells) AS has_all_cells,
        CASE WHEN line.cells[position] NOT IN ('', 'NA', 'NaN', 'null') THEN line.cells[position] END AS cell
    FROM split_lines AS line
    JOIN (
        SELECT file_name, cells, generate_subscripts(cells, 1) AS position FROM split_lines WHERE line_no = 1
    ) AS header USING (file_name)
    WHERE line.line_no > 1
)
