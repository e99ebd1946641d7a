-- The inserted facts of files with a rejected record, each with the first skipped record of its key in another file.
-- uses: fact_outcomes, record_outcomes
WITH facts AS (
    SELECT *, file_name IN (SELECT file_name FROM record_outcomes WHERE outcome = 'rejected') AS is_withdrawn,
        (target, facility_id, new_code, item_id, period_year, upper(period_month)) AS fact_key
    FROM fact_outcomes
), successors AS (
    SELECT * FROM facts
    WHERE outcome = 'skipped' AND NOT is_withdrawn
    QUALIFY row_number() OVER (PARTITION BY fact_key ORDER BY file_name, row_no, col_no) = 1
)
SELECT f.file_name, f.target, f.row_no, f.col_no, f.total AS old_total, s.file_name AS new_file, s.total AS new_total
FROM facts f LEFT JOIN successors s ON s.fact_key IS NOT DISTINCT FROM f.fact_key
WHERE f.outcome = 'inserted' AND f.is_withdrawn
