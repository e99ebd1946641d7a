-- The facilities expected, reporting and complete by county and month.
-- uses: stored_facts, calendar_months, facility_areas
WITH reports AS (
    SELECT facility_id, month_start, count(DISTINCT target) AS sorts
    FROM stored_facts
    JOIN calendar_months USING (period_year, month_name)
    JOIN facility USING (facility_id)
    WHERE target IN ('patient', 'consumption', 'stock')
    GROUP BY ALL
), due AS (
    SELECT facility_id, unnest(generate_series(
        first_month, (SELECT max(month_start) FROM reports), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM (SELECT facility_id, min(month_start) AS first_month FROM reports GROUP BY ALL)
)
SELECT county_id, month_start, count(*) AS expected, count(sorts) AS reported,
    count(*) FILTER (sorts = 3) AS complete, count(sorts) / count(*) AS reporting_rate
FROM due
LEFT JOIN reports USING (facility_id, month_start)
LEFT JOIN facility_areas USING (facility_id)
GROUP BY ALL
