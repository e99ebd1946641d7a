-- The last row and column of each sheet that has a layout, and where its data starts.
SELECT file_name, sheet_name, first_row, id_col,
    coalesce(max(declared_rows), max(row_no))::INT AS last_row,
    coalesce(max(declared_cols), max(len(cells)))::INT AS last_col
FROM sheet_rows
JOIN (
    VALUES ('Ordering Points', 2, NULL), ('Current patients by ART site', 7, 1),
        ('Facility Cons by ARV Medicine', 9, 1), ('Facility SOH by ARV Medicine', 9, 1),
        ('Stock Status', 5, 1), ('Dispensed Old Form', 4, 2)
) AS layouts (sheet_name, first_row, id_col) USING (sheet_name)
GROUP BY ALL
