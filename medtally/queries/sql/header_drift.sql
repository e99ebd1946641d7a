-- The drug labels that each report has and its sender's previous one hasn't, and the reverse.
-- uses: drug_records, report_periods
WITH labels AS (
    SELECT DISTINCT file_name, ledger, upper(drug_name) AS drug_name, upper(pack_size) AS pack_size
    FROM drug_records
), pairs AS (
    SELECT file_name, ledger, lag(file_name) OVER (
        PARTITION BY lower(split_part(file_name, '-', 1)), ledger ORDER BY month_start, file_name
    ) AS previous_file
    FROM (SELECT DISTINCT file_name, ledger FROM labels)
    JOIN report_periods USING (file_name)
    WHERE month_start IS NOT NULL
)
SELECT p.file_name, p.ledger, drug_name, pack_size, previous_file,
    IF(max(side) = p.file_name, 'added', 'dropped') AS change_type
FROM (SELECT *, unnest([file_name, previous_file]) AS side FROM pairs WHERE previous_file IS NOT NULL) p
JOIN labels l ON l.file_name = p.side AND l.ledger = p.ledger
GROUP BY p.file_name, p.ledger, drug_name, pack_size, previous_file
HAVING count(*) = 1
