-- One record per data row and regimen column.
-- uses: data_rows, sheet_cells
SELECT file_name, row_no, col_no, key_3 AS mflcode, regimen_code, cell_text AS total_text,
    period_month, year_text
FROM data_rows
JOIN (
    SELECT file_name, sheet_name, col_no, key_form AS regimen_code FROM sheet_cells WHERE row_no = 5
) USING (file_name, sheet_name)
LEFT JOIN sheet_cells USING (file_name, sheet_name, row_no, col_no)
WHERE sheet_name = 'Current patients by ART site' AND col_no >= 5 AND col_no < last_col
    AND regimen_code <> 'None'
