-- The rows that a load reads, with their file's period and the forms of their first three cells.
-- uses: numbered_rows, report_periods, sheet_cells
SELECT file_name, sheet_name, row_no, last_col, period_month, year_text,
    max(key_form) FILTER (col_no = 1) AS key_1,
    max(key_form) FILTER (col_no = 2) AS key_2,
    max(key_form) FILTER (col_no = 3) AS key_3,
    max(label_form) FILTER (col_no = 2) AS label_2,
    max(label_form) FILTER (col_no = 3) AS label_3
FROM numbered_rows
JOIN report_periods USING (file_name)
LEFT JOIN (FROM sheet_cells WHERE col_no <= 3) USING (file_name, sheet_name, row_no)
WHERE is_read AND NOT bad_file_name
GROUP BY ALL
