-- National consumption per drug and month.
-- uses: drug_figures
SELECT drug_id, month_start, sum(consumption)::BIGINT AS consumption, count(*) AS facilities
FROM drug_figures
WHERE consumption IS NOT NULL
GROUP BY ALL
