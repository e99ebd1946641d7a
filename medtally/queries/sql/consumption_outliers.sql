-- The figures more than ten median deviations from their series' median.
-- uses: drug_figures
WITH centred AS (
    SELECT facility_id, drug_id, month_start, consumption AS total,
        median(consumption::DOUBLE) OVER (PARTITION BY facility_id, drug_id) AS median_total
    FROM drug_figures
    WHERE consumption IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY facility_id, drug_id) >= 6
)
SELECT *, median(abs(total - median_total)) OVER (PARTITION BY facility_id, drug_id) AS median_deviation
FROM centred
QUALIFY abs(total - median_total) > 10 * greatest(median_deviation, 1)
