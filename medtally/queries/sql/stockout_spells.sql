-- The runs of months without stock: each first month with the nearest last month.
-- uses: drug_figures
WITH months AS (
    SELECT f.facility_id, f.drug_id, f.month_start, p.stock AS stock_before, n.stock AS stock_after
    FROM drug_figures f
    LEFT JOIN drug_figures p ON p.facility_id = f.facility_id AND p.drug_id = f.drug_id
        AND p.month_start = f.month_start - INTERVAL 1 MONTH
    LEFT JOIN drug_figures n ON n.facility_id = f.facility_id AND n.drug_id = f.drug_id
        AND n.month_start = f.month_start + INTERVAL 1 MONTH
    WHERE f.stock <= 0
)
SELECT facility_id, drug_id, a.month_start AS first_month, z.month_start AS last_month,
    (date_diff('month', a.month_start, z.month_start) + 1)::INT AS months_out,
    z.stock_after IS NOT NULL AS restocked
FROM (FROM months WHERE coalesce(stock_before, 1) > 0) a
JOIN (FROM months WHERE coalesce(stock_after, 1) > 0) z USING (facility_id, drug_id)
WHERE z.month_start >= a.month_start
QUALIFY row_number() OVER (PARTITION BY facility_id, drug_id, a.month_start ORDER BY z.month_start) = 1
