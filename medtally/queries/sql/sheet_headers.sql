-- The labelled columns that a load reads.
-- uses: sheet_cells, drug_columns, sheet_extents, report_periods
SELECT file_name, sheet_name, col_no, regimen_code, drug_name, pack_size, headers.period_month
FROM (
    SELECT * FROM drug_columns
    UNION ALL BY NAME
    SELECT file_name, sheet_name, col_no, key_form AS regimen_code FROM sheet_cells
    WHERE sheet_name = 'Current patients by ART site' AND row_no = 5 AND col_no >= 5 AND key_form <> 'None'
    UNION ALL BY NAME
    SELECT file_name, sheet_name, col_no, month_form AS period_month FROM sheet_cells
    WHERE sheet_name = 'Stock Status' AND row_no = 3 AND col_no >= 4 AND month_form <> 'None'
) headers
JOIN sheet_extents USING (file_name, sheet_name)
JOIN report_periods USING (file_name)
WHERE NOT bad_file_name AND col_no <= last_col - IF(sheet_name = 'Stock Status', 0, 1)
