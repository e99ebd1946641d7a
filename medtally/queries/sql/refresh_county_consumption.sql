-- The groups of the county summary that a load adds figures to.
-- uses: drug_figures, facility_areas, fact_outcomes, calendar_months
WITH figures AS (
    SELECT county_id, drug_id, month_start, consumption AS total, false AS is_new
    FROM drug_figures
    LEFT JOIN facility_areas USING (facility_id)
    UNION ALL
    SELECT coalesce(a.county_id, s.county_id), drug_id, month_start, total, true
    FROM fact_outcomes o
    JOIN calendar_months c ON c.period_year = o.period_year AND c.month_name = upper(o.period_month)
    LEFT JOIN facility_areas a USING (facility_id)
    LEFT JOIN subcounty s ON s.subcounty_id = o.new_subcounty_id
    WHERE target = 'consumption' AND outcome = 'inserted'
)
SELECT county_id, drug_id, month_start, count(*) FILTER (is_new) AS added_figures,
    (sum(total) FILTER (NOT is_new))::BIGINT AS total_before, sum(total)::BIGINT AS total_after
FROM figures
GROUP BY ALL
HAVING bool_or(is_new)
