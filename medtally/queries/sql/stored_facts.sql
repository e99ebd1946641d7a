-- The rows of the three fact tables in one shape.
SELECT 'patient' AS target, facility_id, regimen_id AS item_id, period_year,
    upper(period_month) AS month_name, total
FROM patient_totals
UNION ALL SELECT ledger, facility_id, drug_id, period_year, upper(period_month), total FROM drug_totals
UNION ALL SELECT 'national_stock', NULL, drug_id, period_year, upper(period_month), issue_total
FROM national_stock
