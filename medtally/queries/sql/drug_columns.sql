-- The columns of the drug cross-tabs that are headed by both a drug and a pack size.
-- uses: sheet_cells
SELECT file_name, sheet_name, col_no,
    max(label_form) FILTER (row_no = drug_row) AS drug_name,
    max(label_form) FILTER (row_no = drug_row + 1) AS pack_size
FROM sheet_cells
JOIN (
    VALUES ('Facility Cons by ARV Medicine', 7, 4), ('Facility SOH by ARV Medicine', 7, 4),
        ('Dispensed Old Form', 2, 3)
) AS layouts (sheet_name, drug_row, first_col) USING (sheet_name)
WHERE col_no >= first_col
GROUP BY file_name, sheet_name, col_no
HAVING drug_name NOT IN ('', 'None') AND pack_size NOT IN ('', 'None')
