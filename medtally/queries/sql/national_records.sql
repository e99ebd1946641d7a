-- One record per data row and month block of the central store's sheets.
-- uses: data_rows, sheet_cells
SELECT r.file_name, r.row_no, head.col_no, r.label_2 AS drug_name, r.label_3 AS pack_size,
    head.month_form AS period_month, r.year_text,
    max(cell.cell_text) FILTER (cell.col_no = head.col_no) AS issue_text,
    max(cell.cell_text) FILTER (cell.col_no = head.col_no + 1) AS soh_text,
    max(cell.cell_text) FILTER (cell.col_no = head.col_no + 2) AS supplier_text,
    max(cell.cell_text) FILTER (cell.col_no = head.col_no + 3) AS received_text,
    head.col_no + 3 > r.last_col AS short_block
FROM data_rows r
JOIN sheet_cells head ON head.file_name = r.file_name AND head.sheet_name = r.sheet_name AND head.row_no = 3
LEFT JOIN sheet_cells cell
    ON cell.file_name = r.file_name AND cell.sheet_name = r.sheet_name AND cell.row_no = r.row_no
    AND cell.col_no <= r.last_col
WHERE r.sheet_name = 'Stock Status' AND head.col_no BETWEEN 4 AND r.last_col AND head.month_form <> 'None'
GROUP BY ALL
