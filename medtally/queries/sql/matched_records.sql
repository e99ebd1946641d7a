-- All fact records with the matches of their lookups; a lookup that is not needed counts as one match.
-- uses: typed_records, dimension_keys
WITH looked_up AS (
    SELECT r.*,
        IF(target = 'national_stock', 1, coalesce(f.entries, 0)) AS facility_matches,
        coalesce(g.entries, d.entries, 0) AS item_matches,
        IF(f.entries = 1, f.lowest_id, NULL) AS facility_id,
        IF(g.entries = 1, g.lowest_id, NULL) AS regimen_id,
        IF(d.entries = 1, d.lowest_id, NULL) AS drug_id
    FROM typed_records r
    LEFT JOIN dimension_keys f ON f.dimension = 'facility' AND f.match_key = upper(mflcode)
    LEFT JOIN dimension_keys g ON g.dimension = 'regimen' AND g.match_key = upper(regimen_code)
    LEFT JOIN dimension_keys d
        ON d.dimension = 'drug' AND d.match_key = upper(drug_name) AND d.pack_key = upper(pack_size)
)
SELECT *, coalesce(regimen_id, drug_id) AS item_id,
    CASE
        WHEN type_fault IS NOT NULL THEN type_fault
        WHEN facility_matches > 1 OR item_matches > 1 THEN 'ambiguous_key'
        WHEN facility_matches = 0 OR item_matches = 0 THEN 'unresolved_key'
    END AS reason
FROM looked_up
