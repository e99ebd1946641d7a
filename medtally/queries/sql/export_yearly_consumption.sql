-- Labelled yearly cross-tabs of consumption.
-- uses: drug_figures, drug_catalog
SELECT facility_id, drug_id, year(month_start)::INT AS period_year, mflcode, drug_name, pack_size,
    max(consumption) FILTER (month(month_start) = 1) AS m01,
    max(consumption) FILTER (month(month_start) = 2) AS m02,
    max(consumption) FILTER (month(month_start) = 3) AS m03,
    max(consumption) FILTER (month(month_start) = 4) AS m04,
    max(consumption) FILTER (month(month_start) = 5) AS m05,
    max(consumption) FILTER (month(month_start) = 6) AS m06,
    max(consumption) FILTER (month(month_start) = 7) AS m07,
    max(consumption) FILTER (month(month_start) = 8) AS m08,
    max(consumption) FILTER (month(month_start) = 9) AS m09,
    max(consumption) FILTER (month(month_start) = 10) AS m10,
    max(consumption) FILTER (month(month_start) = 11) AS m11,
    max(consumption) FILTER (month(month_start) = 12) AS m12,
    sum(consumption)::BIGINT AS year_total
FROM drug_figures
LEFT JOIN facility USING (facility_id)
LEFT JOIN drug_catalog USING (drug_id)
WHERE consumption IS NOT NULL
GROUP BY ALL
