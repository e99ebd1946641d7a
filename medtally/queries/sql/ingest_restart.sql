-- The store after a full load, summed up by target and period.
-- uses: stored_facts, fact_outcomes
SELECT target, period_year, month_name AS period_month, count(*) AS fact_rows,
    sum(total)::BIGINT AS total_sum, count(DISTINCT facility_id) + count(DISTINCT new_code) AS facilities
FROM (
    SELECT * FROM stored_facts
    UNION ALL BY NAME
    SELECT target, facility_id, new_code, period_year, upper(period_month) AS month_name, total
    FROM fact_outcomes
    WHERE outcome = 'inserted'
)
GROUP BY ALL
