-- Reported consumption by drug and month, beside straight-line estimates for the months that series skip.
-- uses: drug_figures, calendar_months
WITH figures AS (
    SELECT drug_id, month_start, consumption,
        lead(month_start) OVER series AS next_month, lead(consumption) OVER series AS next_consumption
    FROM drug_figures
    WHERE consumption IS NOT NULL
    WINDOW series AS (PARTITION BY facility_id, drug_id ORDER BY month_start)
), completed AS (
    SELECT drug_id, month_start, consumption AS reported, NULL::DOUBLE AS estimated FROM figures
    UNION ALL
    SELECT drug_id, c.month_start, NULL, consumption + (next_consumption::DOUBLE - consumption)
        * date_diff('month', f.month_start, c.month_start) / date_diff('month', f.month_start, next_month)
    FROM figures f JOIN calendar_months c ON c.month_start > f.month_start AND c.month_start < next_month
)
SELECT drug_id, month_start,
    count(reported) AS reported_facilities, coalesce(sum(reported), 0)::BIGINT AS reported_total,
    count(estimated) AS estimated_facilities, coalesce(fsum(estimated), 0) AS estimated_total
FROM completed
GROUP BY ALL
