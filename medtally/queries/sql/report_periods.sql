-- The period in each file name.
-- uses: calendar_months
WITH split AS (
    SELECT file_name, string_split(replace(string_split(file_name, '-')[2], '.xlsx', ''), '_') AS pieces,
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks
    FROM (SELECT file_name FROM sheet_rows UNION SELECT file_name FROM inbox_files)
), named AS (
    SELECT file_name, pieces[2] IS NULL AS bad_file_name,
        CASE WHEN pieces[2] IS NOT NULL THEN array_to_string(
            [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(pieces[1], blanks)), ' ')], ' '
        ) END AS period_month,
        pieces[2] AS year_text
    FROM split
)
SELECT named.*, month_start
FROM named
LEFT JOIN calendar_months ON period_year::VARCHAR = year_text AND month_name = upper(period_month)
