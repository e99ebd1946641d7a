-- What a load does with each facility listing, and the subcounty it would give.
-- uses: facility_records, dimension_keys
WITH checked AS (
    SELECT r.*, f.entries IS NOT NULL AS is_known, coalesce(c.entries, 0) > 1 AS county_is_ambiguous,
        IF(f.entries = 1, f.lowest_id, NULL) AS facility_id, IF(c.entries = 1, c.lowest_id, NULL) AS county_id,
        (SELECT min(s.subcounty_id) FROM subcounty s WHERE s.county_id = c.lowest_id AND c.entries = 1)
            AS subcounty_id,
        CASE
            WHEN length(mflcode) > 20 OR length(facility_name) > 150 OR length(county_name) > 30
                THEN 'too_long'
            WHEN coalesce(mflcode, '') = '' THEN 'unresolved_key'
            WHEN f.entries > 1 THEN 'ambiguous_key'
        END AS fault
    FROM facility_records r
    LEFT JOIN dimension_keys f ON f.dimension = 'facility' AND f.match_key = mflcode
    LEFT JOIN dimension_keys c ON c.dimension = 'county' AND c.match_key = county_name
), ordered AS (
    SELECT *, is_known OR coalesce(bool_or(fault IS NULL AND NOT county_is_ambiguous) OVER (
        PARTITION BY mflcode ORDER BY file_name, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS is_registered
    FROM checked
)
SELECT file_name, row_no, mflcode, facility_name, county_name, facility_id, county_id, subcounty_id,
    coalesce(fault, IF(county_is_ambiguous AND NOT is_registered, 'ambiguous_key', NULL)) AS reason,
    CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN is_registered THEN 'skipped' ELSE 'inserted' END
        AS outcome
FROM ordered
