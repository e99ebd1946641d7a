-- The valid consumption records more than ten median deviations from their stored series' median.
-- uses: matched_records, drug_figures
SELECT file_name, row_no, col_no, facility_id, drug_id, total, median_total, median_deviation
FROM matched_records
JOIN (
    SELECT facility_id, drug_id, median(consumption::DOUBLE) AS median_total,
        mad(consumption::DOUBLE) AS median_deviation
    FROM drug_figures
    GROUP BY ALL
    HAVING count(consumption) >= 6
) USING (facility_id, drug_id)
WHERE target = 'consumption' AND reason IS NULL AND abs(total - median_total) > 10 * greatest(median_deviation, 1)
