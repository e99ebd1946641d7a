-- For each facility that a merge removes, its facts that move and that are dropped.
WITH members AS (
    SELECT facility_id, min(facility_id) OVER (PARTITION BY upper(rtrim(mflcode, ' '))) AS survivor_id
    FROM facility
    WHERE rtrim(mflcode, ' ') <> ''
), facts AS (
    SELECT facility_id, total, coalesce(regimen_id, drug_id) IS NOT NULL
        AND facility_id > min(facility_id) OVER (
            PARTITION BY survivor_id, ledger, regimen_id, drug_id, period_year, upper(period_month)
        ) AS is_dropped
    FROM (SELECT * FROM patient_totals UNION ALL BY NAME SELECT * FROM drug_totals)
    JOIN members USING (facility_id)
)
SELECT facility_id, survivor_id, count(*) FILTER (NOT is_dropped) AS moved_rows,
    count(*) FILTER (is_dropped) AS dropped_rows,
    coalesce(sum(total) FILTER (NOT is_dropped), 0)::BIGINT AS moved_total
FROM members
LEFT JOIN facts USING (facility_id)
WHERE facility_id <> survivor_id
GROUP BY ALL
