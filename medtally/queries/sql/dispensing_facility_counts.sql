-- The exact number of facilities that dispensed each drug per quarter, per year and overall.
-- uses: drug_figures
SELECT drug_id, period_label, count(DISTINCT facility_id) AS facilities
FROM (
    SELECT drug_id, facility_id, unnest([
        year(month_start) || '-Q' || quarter(month_start), year(month_start)::VARCHAR, 'all'
    ]) AS period_label
    FROM drug_figures
    WHERE consumption > 0
)
GROUP BY ALL
