-- Each known sheet's extent and number of data rows.
-- uses: sheet_edges, numbered_rows
SELECT file_name, sheet_name, e.last_row, e.last_col, count(*) FILTER (is_read) AS data_rows
FROM sheet_edges e
LEFT JOIN numbered_rows USING (file_name, sheet_name)
WHERE sheet_name <> 'Dispensed Old Form'
GROUP BY ALL
