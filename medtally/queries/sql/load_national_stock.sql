-- The national facts that a load inserts.
-- uses: unstored_facts
SELECT drug_id, period_year, period_month, total AS issue_total, soh_total, supplier_total, received_total,
    file_name
FROM unstored_facts
WHERE target = 'national_stock'
