-- The first valid record of each key that is not stored.
-- uses: matched_records, stored_facts
SELECT r.*
FROM matched_records r
ANTI JOIN stored_facts s
    ON s.target = r.target AND s.facility_id IS NOT DISTINCT FROM r.facility_id AND s.item_id = r.item_id
    AND s.period_year = r.period_year AND s.month_name = upper(r.period_month)
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY r.target, r.facility_id, r.item_id, r.period_year, r.period_month
    ORDER BY file_name, row_no, col_no
) = 1
