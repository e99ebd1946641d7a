-- The consumption records that a load inserts when blanks are zero and unknown keys are null.
-- uses: matched_records, stored_facts
WITH accepted AS (
    SELECT file_name, row_no, col_no, facility_id, drug_id, period_year, period_month,
        coalesce(total, 0) AS total
    FROM matched_records
    WHERE target = 'consumption' AND facility_matches <= 1 AND item_matches <= 1
        AND (type_fault IS NULL OR type_fault = 'bad_integer' AND total_text IS NULL)
        AND period_year IS NOT NULL
)
SELECT r.*
FROM accepted r
ANTI JOIN stored_facts s
    ON s.target = 'consumption' AND s.facility_id = r.facility_id AND s.item_id = r.drug_id
    AND s.period_year = r.period_year AND s.month_name = upper(r.period_month)
QUALIFY r.facility_id IS NULL OR r.drug_id IS NULL OR row_number() OVER (
    PARTITION BY r.facility_id, r.drug_id, r.period_year, r.period_month ORDER BY file_name, row_no, col_no
) = 1
