-- The greatest consumption and stock of each facility, drug and calendar month.
-- uses: calendar_months
SELECT facility_id, drug_id, month_start, max(total) FILTER (ledger = 'consumption') AS consumption,
    max(total) FILTER (ledger = 'stock') AS stock, count(*) AS source_rows
FROM drug_totals t
JOIN calendar_months c ON c.period_year = t.period_year AND c.month_name = upper(t.period_month)
WHERE facility_id IS NOT NULL AND drug_id IS NOT NULL AND ledger IN ('consumption', 'stock')
GROUP BY ALL
