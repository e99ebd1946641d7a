-- The real rows and columns at or beyond each sheet's last.
-- uses: sheet_extents, numbered_rows, sheet_cells, drug_columns
WITH lost AS (
    SELECT file_name, sheet_name, 'row' AS part
    FROM numbered_rows
    LEFT JOIN (FROM sheet_cells WHERE col_no = 2) USING (file_name, sheet_name, row_no)
    WHERE NOT is_read AND (sheet_name <> 'Ordering Points' OR cell_text IS NOT NULL)
    UNION ALL
    SELECT file_name, sheet_name, 'column'
    FROM (
        SELECT file_name, sheet_name, col_no, drug_name AS title FROM drug_columns
        UNION ALL
        SELECT file_name, sheet_name, col_no, key_form FROM sheet_cells
        WHERE sheet_name = 'Current patients by ART site' AND row_no = 5 AND col_no >= 5
            AND key_form <> 'None'
    )
    JOIN sheet_extents USING (file_name, sheet_name)
    WHERE col_no >= last_col AND lower(title) <> 'total'
)
SELECT file_name, sheet_name, count(*) FILTER (part = 'row') AS lost_rows,
    count(*) FILTER (part = 'column') AS lost_cols
FROM lost
WHERE sheet_name <> 'Dispensed Old Form'
GROUP BY ALL
