-- The labels whose lookup finds nothing.
-- uses: matched_records
SELECT dimension, coalesce(upper(text), '') AS label, coalesce(upper(pack), '') AS pack_size,
    count(*) AS record_count, count(DISTINCT file_name) AS file_count, min(file_name) AS first_file
FROM (
    SELECT 'facility' AS dimension, mflcode AS text, NULL AS pack, file_name
    FROM matched_records WHERE facility_matches = 0
    UNION ALL
    SELECT IF(target = 'patient', 'regimen', 'drug'), coalesce(regimen_code, drug_name), pack_size, file_name
    FROM matched_records WHERE item_matches = 0
)
GROUP BY ALL
