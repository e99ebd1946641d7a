-- National holdings in months of recent national use.
-- uses: drug_figures, national_figures
WITH sums AS (
    SELECT drug_id, month_start, sum(consumption) AS used, sum(stock) AS held FROM drug_figures GROUP BY ALL
), rates AS (
    SELECT n.*, avg(used) AS avg_use, max(held) FILTER (s.month_start = n.month_start) AS held
    FROM national_figures n
    LEFT JOIN sums s
        ON s.drug_id = n.drug_id AND date_diff('month', s.month_start, n.month_start) BETWEEN 0 AND 2
    GROUP BY ALL
)
SELECT drug_id, month_start, avg_use,
    IF(avg_use > 0, soh_total / avg_use, NULL) AS central_months,
    IF(avg_use > 0, supplier_total / avg_use, NULL) AS supplier_months,
    IF(avg_use > 0, held / avg_use, NULL) AS facility_months
FROM rates
