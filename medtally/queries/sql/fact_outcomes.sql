-- What a full load does with each fact record, once the new facilities are registered.
-- uses: matched_records, new_facilities, stored_facts
WITH decided AS (
    SELECT r.* EXCLUDE (reason), n.mflcode AS new_code, n.subcounty_id AS new_subcounty_id,
        IF(r.reason = 'unresolved_key' AND n.mflcode IS NOT NULL AND item_matches = 1, NULL, r.reason)
            AS reason,
        s.target IS NOT NULL AS is_stored
    FROM matched_records r
    LEFT JOIN new_facilities n ON n.mflcode = upper(r.mflcode)
    LEFT JOIN (
        SELECT DISTINCT * EXCLUDE (total) FROM stored_facts
        WHERE facility_id IS NOT NULL OR target = 'national_stock'
    ) s
        ON s.target = r.target AND s.facility_id IS NOT DISTINCT FROM r.facility_id AND s.item_id = r.item_id
        AND s.period_year = r.period_year AND s.month_name = upper(r.period_month)
)
SELECT *,
    CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN is_stored OR row_number() OVER (
            PARTITION BY reason, target, facility_id, new_code, item_id, period_year, period_month
            ORDER BY file_name, row_no, col_no
        ) > 1 THEN 'skipped'
        ELSE 'inserted'
    END AS outcome
FROM decided
