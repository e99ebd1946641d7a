-- The greatest patient count of each facility, regimen and calendar month.
-- uses: calendar_months
SELECT facility_id, regimen_id, month_start, max(total) AS total
FROM patient_totals t
JOIN calendar_months c ON c.period_year = t.period_year AND c.month_name = upper(t.period_month)
WHERE facility_id IS NOT NULL AND regimen_id IS NOT NULL
GROUP BY ALL
