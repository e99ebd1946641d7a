-- One record per data row and drug column of the consumption and stock sheets.
-- uses: data_rows, drug_columns, sheet_cells
SELECT file_name, IF(sheet_name = 'Facility Cons by ARV Medicine', 'consumption', 'stock') AS ledger,
    row_no, col_no, key_3 AS mflcode, drug_name, pack_size, cell_text AS total_text, period_month, year_text
FROM data_rows
JOIN drug_columns USING (file_name, sheet_name)
LEFT JOIN sheet_cells USING (file_name, sheet_name, row_no, col_no)
WHERE sheet_name <> 'Dispensed Old Form' AND col_no < last_col
