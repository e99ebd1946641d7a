-- The rows from the first data row on that have a row id, and whether a load reads them.
-- uses: sheet_edges, sheet_cells
SELECT r.file_name, r.sheet_name, r.row_no, e.last_col,
    r.row_no < e.last_row OR (r.row_no = e.last_row AND r.sheet_name = 'Dispensed Old Form') AS is_read
FROM sheet_rows r
JOIN sheet_edges e ON e.file_name = r.file_name AND e.sheet_name = r.sheet_name
LEFT JOIN sheet_cells id
    ON id.file_name = r.file_name AND id.sheet_name = r.sheet_name AND id.row_no = r.row_no
    AND id.col_no = e.id_col
WHERE r.row_no >= e.first_row AND (
    e.id_col IS NULL OR id.cell_text <> '' AND CASE id.kind
        WHEN 'number' THEN try_cast(id.cell_text AS DOUBLE) IS DISTINCT FROM 0
        WHEN 'bool' THEN lower(id.cell_text) <> 'false'
        ELSE true
    END
)
