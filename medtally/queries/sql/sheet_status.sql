-- Whether each known sheet, and its workbook, imports without a rejected record.
-- uses: sheet_extents, report_periods, record_outcomes
SELECT file_name, sheet_name, count(outcome) AS record_count, count(reason) AS rejected,
    count(reason) = 0 AS sheet_ok,
    IF(count(reason) = 0, 'Sheet Import Success!', 'Sheet Import Failed!') AS message,
    bool_and(count(reason) = 0) OVER (PARTITION BY file_name) AS workbook_ok
FROM sheet_extents
JOIN report_periods USING (file_name)
LEFT JOIN record_outcomes USING (file_name, sheet_name)
WHERE NOT bad_file_name
GROUP BY file_name, sheet_name
