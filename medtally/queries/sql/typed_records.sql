-- All fact records with their integers, and the fault that types and lengths reveal.
-- uses: patient_records, drug_records, national_records, integer_texts
WITH records AS (
    SELECT *, 'patient' AS target FROM patient_records
    UNION ALL BY NAME SELECT * EXCLUDE (ledger), ledger AS target FROM drug_records
    UNION ALL BY NAME SELECT *, 'national_stock' AS target, issue_text AS total_text FROM national_records
)
SELECT records.*, y.value AS period_year, t.value AS total,
    soh.value AS soh_total, supplier.value AS supplier_total, received.value AS received_total,
    CASE
        WHEN short_block THEN 'short_block'
        WHEN length(mflcode) > 20 OR length(regimen_code) > 6 OR length(drug_name) > 255
            OR length(pack_size) > 20 OR length(period_month) > 3 THEN 'too_long'
        WHEN y.value IS NULL OR t.value IS NULL THEN 'bad_integer'
        WHEN target = 'national_stock'
            AND (soh.value IS NULL OR supplier.value IS NULL OR received.value IS NULL) THEN 'bad_integer'
    END AS type_fault
FROM records
LEFT JOIN integer_texts y ON y.text = year_text
LEFT JOIN integer_texts t ON t.text = total_text
LEFT JOIN integer_texts soh ON soh.text = soh_text
LEFT JOIN integer_texts supplier ON supplier.text = supplier_text
LEFT JOIN integer_texts received ON received.text = received_text
