-- Every key of the four dimensions, with how many entries hold it and their extreme ids.
-- uses: drug_catalog
SELECT dimension, rtrim(label, ' ') AS match_key, rtrim(pack, ' ') AS pack_key,
    count(*) AS entries, min(id) AS lowest_id, max(id) AS highest_id
FROM (
    SELECT 'facility' AS dimension, upper(mflcode) AS label, '' AS pack, facility_id AS id FROM facility
    UNION ALL SELECT 'regimen', upper(regimen_code), '', regimen_id FROM regimen
    UNION ALL SELECT 'county', lower(county_name), '', county_id FROM county
    UNION ALL SELECT 'drug', upper(drug_name), upper(pack_size), drug_id FROM drug_catalog
)
WHERE label IS NOT NULL AND pack IS NOT NULL
GROUP BY ALL
