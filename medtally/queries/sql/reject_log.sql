-- The log entry of each rejected record.
-- uses: record_outcomes
SELECT file_name, sheet_name, row_no, col_no, target, reason,
    'SHEET: ' || sheet_name || ' ERROR: ' || reason || ' PROCEDURE: CALL proc_save_' || target || '('
        || array_to_string(['''' || coalesce(text, 'None') || '''' FOR text IN arguments], ',') || ');'
        AS message
FROM record_outcomes
WHERE outcome = 'rejected'
