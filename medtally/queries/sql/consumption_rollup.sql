-- Monthly consumption per drug at three levels of area.
-- uses: drug_figures, facility_areas
SELECT CASE grouping(county_id, subcounty_id) WHEN 0 THEN 'subcounty' WHEN 1 THEN 'county' ELSE 'national' END
        AS area_level,
    county_id, subcounty_id, drug_id, month_start, sum(consumption)::BIGINT AS consumption,
    count(DISTINCT facility_id) AS facilities
FROM drug_figures
LEFT JOIN facility_areas USING (facility_id)
WHERE consumption IS NOT NULL
GROUP BY drug_id, month_start, ROLLUP (county_id, subcounty_id)
