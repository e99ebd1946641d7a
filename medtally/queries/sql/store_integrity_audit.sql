-- The faulty rows and repeated keys of each fact table and year.
WITH facts AS (
    SELECT *, 'patient_totals' AS table_name, [total] AS measures,
        facility_id IS NULL OR regimen_id IS NULL AS has_null_id
    FROM patient_totals
    UNION ALL BY NAME
    SELECT *, 'drug_totals' AS table_name, [total] AS measures,
        facility_id IS NULL OR drug_id IS NULL AS has_null_id
    FROM drug_totals
    UNION ALL BY NAME
    SELECT *, 'national_stock' AS table_name, drug_id IS NULL AS has_null_id,
        [issue_total, soh_total, supplier_total, received_total] AS measures
    FROM national_stock
), keyed AS (
    SELECT *, NOT has_null_id AND row_number() OVER same_key = 2 AS marks_repeat,
        min(measures) OVER same_key <> max(measures) OVER same_key AS conflicts
    FROM facts
    WINDOW same_key AS (
        PARTITION BY table_name, facility_id, regimen_id, drug_id, ledger, period_year, upper(period_month)
    )
)
SELECT table_name, period_year, count(*) AS fact_rows, count(*) FILTER (has_null_id) AS null_id_rows,
    count(*) FILTER (
        facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM facility)
        OR regimen_id IS NOT NULL AND regimen_id NOT IN (SELECT regimen_id FROM regimen)
        OR drug_id IS NOT NULL AND drug_id NOT IN (SELECT drug_id FROM drug)
    ) AS orphan_rows,
    count(*) FILTER (upper(period_month) NOT IN (
        'JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'
    )) AS bad_month_rows,
    count(*) FILTER (list_min(measures) < 0) AS negative_rows,
    count(*) FILTER (marks_repeat) AS repeated_keys,
    count(*) FILTER (marks_repeat AND conflicts) AS conflicting_keys
FROM keyed
GROUP BY table_name, period_year
