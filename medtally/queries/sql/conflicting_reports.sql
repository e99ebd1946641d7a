-- The keys with a reported total other than the one that is kept.
-- uses: matched_records, stored_facts
WITH compared AS (
    SELECT r.*, s.total IS NOT NULL AS already_stored,
        coalesce(s.total, first_value(r.total) OVER in_order) AS kept_total,
        row_number() OVER in_order AS place
    FROM matched_records r
    LEFT JOIN (SELECT * EXCLUDE (total), max(total) AS total FROM stored_facts GROUP BY ALL) s
        ON s.target = r.target AND s.facility_id = r.facility_id AND s.item_id = r.item_id
        AND s.period_year = r.period_year AND s.month_name = upper(r.period_month)
    WHERE reason IS NULL AND r.target <> 'national_stock'
    WINDOW in_order AS (
        PARTITION BY r.target, r.facility_id, r.item_id, r.period_year, r.period_month
        ORDER BY file_name, row_no, col_no
    )
)
SELECT target, facility_id, item_id, period_year, period_month, already_stored, kept_total,
    count(*) AS ignored_records, arg_max(total, place) AS ignored_total,
    arg_max(file_name, place) AS ignored_file
FROM compared
WHERE total <> kept_total
GROUP BY ALL
