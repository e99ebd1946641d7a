-- Each fact record's year, first measure and fault of type or length.
-- uses: typed_records
SELECT file_name, target, row_no, col_no, period_year, total, type_fault AS reason FROM typed_records
