-- Each regimen's patients and share by county and month.
-- uses: patient_figures, facility_areas
SELECT county_id, month_start, regimen_id, regimen_code, sum(total)::BIGINT AS patients,
    IF(sum(sum(total)) OVER area > 0, sum(total) / sum(sum(total)) OVER area, NULL) AS patient_share
FROM patient_figures
LEFT JOIN facility_areas USING (facility_id)
LEFT JOIN regimen USING (regimen_id)
GROUP BY county_id, month_start, regimen_id, regimen_code
WINDOW area AS (PARTITION BY county_id, month_start)
