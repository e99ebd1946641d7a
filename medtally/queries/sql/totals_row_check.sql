-- The columns whose records don't add up to their stated total.
-- uses: typed_records, sheet_cells, integer_texts
WITH totals_rows AS (
    SELECT file_name, sheet_name, target, max(row_no) AS row_no
    FROM sheet_cells
    JOIN (
        VALUES ('patient', 'Current patients by ART site'), ('consumption', 'Facility Cons by ARV Medicine'),
            ('stock', 'Facility SOH by ARV Medicine')
    ) AS sheets (target, sheet_name) USING (sheet_name)
    WHERE col_no = 3 AND lower(key_form) = 'total'
    GROUP BY ALL
), stated AS (
    SELECT file_name, target, col_no, value AS stated_total
    FROM totals_rows
    JOIN sheet_cells USING (file_name, sheet_name, row_no)
    JOIN integer_texts ON text = cell_text
)
SELECT file_name, target, col_no, stated_total, coalesce(sum(total), 0)::BIGINT AS record_total,
    count(*) - count(total) AS unreadable_cells
FROM typed_records
JOIN stated USING (file_name, target, col_no)
GROUP BY file_name, target, col_no, stated_total
HAVING stated_total <> record_total
