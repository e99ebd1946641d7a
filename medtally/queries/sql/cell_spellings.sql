-- Each distinct non-blank cell with its count and its cleaned forms.
WITH counted AS (
    SELECT cell.kind AS kind, cell.text AS raw_text, count(*) AS cell_count
    FROM (SELECT unnest(cells) AS cell FROM sheet_rows)
    WHERE cell.text IS NOT NULL
    GROUP BY ALL
), rendered AS (
    SELECT *,
        CASE WHEN kind = 'number' THEN regexp_replace(raw_text, '\.0+\z', '') ELSE raw_text END AS cell_text,
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks
    FROM counted
)
SELECT kind, raw_text, cell_count, cell_text,
    trim(replace(cell_text, '''', ''), blanks) AS key_form,
    trim(replace(replace(cell_text, '''', ''), '  ', ' '), blanks) AS label_form,
    array_to_string(
        [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(cell_text, blanks)), ' ')], ' '
    ) AS month_form
FROM rendered
