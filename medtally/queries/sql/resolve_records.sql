-- Each fact record's ids and the reason why it would be rejected.
-- uses: matched_records
SELECT file_name, target, row_no, col_no, facility_id, regimen_id, drug_id, reason FROM matched_records
