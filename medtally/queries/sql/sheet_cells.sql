-- Every non-blank cell at its position, with its cleaned forms.
-- uses: cell_spellings
SELECT placed.file_name, placed.sheet_name, placed.row_no, placed.col_no::INT AS col_no,
    spelling.kind, spelling.cell_text, spelling.key_form, spelling.label_form, spelling.month_form
FROM (
    SELECT file_name, sheet_name, row_no, generate_subscripts(cells, 1) AS col_no, unnest(cells) AS cell
    FROM sheet_rows
) placed
JOIN cell_spellings spelling
    ON spelling.raw_text = placed.cell.text AND spelling.kind IS NOT DISTINCT FROM placed.cell.kind
