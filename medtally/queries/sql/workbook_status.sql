-- Whether each file of the backlog completes.
-- uses: report_periods, sheet_status
SELECT file_name, IF(bad_file_name OR NOT bool_and(sheet_ok), 'failed', 'completed') AS status,
    IF(bad_file_name, 'bad_file_name', NULL) AS file_error,
    coalesce(sum(record_count), 0)::BIGINT AS record_count, coalesce(sum(rejected), 0)::BIGINT AS rejected,
    count(sheet_name)::INT AS sheets
FROM report_periods
LEFT JOIN sheet_status USING (file_name)
WHERE file_name IN (SELECT file_name FROM sheet_rows)
GROUP BY file_name, bad_file_name
