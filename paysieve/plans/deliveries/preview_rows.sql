SELECT file_name, (dense_rank() OVER (PARTITION BY file_name ORDER BY line_no))::INTEGER AS row_no,
    position, column_name, cell
FROM data_cells
QUALIFY row_no <= 5
