-- Each facility's latest stock of each drug.
-- uses: drug_figures
SELECT facility_id, drug_id, max(f.month_start) AS month_start, arg_max(f.stock, f.month_start) AS stock,
    arg_max(f.stock, f.month_start) <= 0 AS out_of_stock,
    max(f.month_start) FILTER (f.stock > 0) AS last_stocked
FROM drug_figures f
WHERE f.stock IS NOT NULL
GROUP BY ALL
