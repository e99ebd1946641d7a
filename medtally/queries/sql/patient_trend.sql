-- Each facility's patients and their change over a month and a year.
-- uses: patient_figures
WITH monthly AS (
    SELECT facility_id, month_start, sum(total)::BIGINT AS patients FROM patient_figures GROUP BY ALL
)
SELECT m.*, m.patients - p.patients AS month_change, m.patients - y.patients AS year_change
FROM monthly m
LEFT JOIN monthly p ON p.facility_id = m.facility_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.facility_id = m.facility_id AND y.month_start = m.month_start - INTERVAL 1 YEAR
