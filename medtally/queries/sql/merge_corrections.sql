-- The drug facts that the last reported figures insert or update.
-- uses: matched_records, stored_facts
WITH winners AS (
    SELECT * FROM matched_records
    WHERE reason IS NULL AND target IN ('consumption', 'stock')
    QUALIFY row_number() OVER (
        PARTITION BY target, facility_id, drug_id, period_year, period_month
        ORDER BY file_name DESC, row_no DESC, col_no DESC
    ) = 1
)
SELECT w.target AS ledger, w.facility_id, w.drug_id, w.period_year, w.period_month,
    IF(count(s.total) = 0, 'inserted', 'updated') AS action,
    max(s.total) AS old_total, w.total AS new_total, w.file_name
FROM winners w
LEFT JOIN stored_facts s
    ON s.target = w.target AND s.facility_id = w.facility_id AND s.item_id = w.drug_id
    AND s.period_year = w.period_year AND s.month_name = upper(w.period_month)
GROUP BY ALL
HAVING bool_or(s.total IS DISTINCT FROM w.total)
