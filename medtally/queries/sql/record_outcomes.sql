-- Every record of a full load with its outcome and its texts in the order of the error log.
-- uses: listing_outcomes, fact_outcomes
SELECT file_name, 'Ordering Points' AS sheet_name, row_no, 0 AS col_no, 'facility' AS target, outcome, reason,
    [mflcode, facility_name, county_name] AS arguments
FROM listing_outcomes
UNION ALL
SELECT file_name, sheet_name, row_no, col_no, target, outcome, reason,
    CASE target
        WHEN 'patient' THEN [mflcode, regimen_code, total_text, period_month, year_text]
        WHEN 'national_stock' THEN [
            drug_name, pack_size, year_text, period_month, issue_text, soh_text, supplier_text, received_text
        ]
        ELSE [mflcode, drug_name, pack_size, year_text, period_month, total_text]
    END
FROM fact_outcomes
JOIN (
    VALUES ('patient', 'Current patients by ART site'), ('consumption', 'Facility Cons by ARV Medicine'),
        ('stock', 'Facility SOH by ARV Medicine'), ('national_stock', 'Stock Status')
) AS sheets (target, sheet_name) USING (target)
