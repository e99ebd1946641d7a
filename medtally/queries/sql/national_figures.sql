-- The greatest of each national measure per drug and calendar month.
-- uses: calendar_months
SELECT drug_id, month_start, max(issue_total) AS issue_total, max(soh_total) AS soh_total,
    max(supplier_total) AS supplier_total, max(received_total) AS received_total
FROM national_stock t
JOIN calendar_months c ON c.period_year = t.period_year AND c.month_name = upper(t.period_month)
WHERE drug_id IS NOT NULL
GROUP BY ALL
