-- The named facilities on the ordering sheets.
-- uses: data_rows
SELECT file_name, row_no, upper(key_2) AS mflcode, lower(key_1) AS facility_name, lower(key_3) AS county_name
FROM data_rows
WHERE sheet_name = 'Ordering Points' AND key_1 <> ''
