-- For each facility, the lowest one that chains of shared codes, or of names and places, reach.
WITH RECURSIVE marks AS (
    SELECT facility_id, nullif(upper(rtrim(mflcode, ' ')), '') AS code,
        nullif(upper(rtrim(facility_name, ' ')), '') AS name, subcounty_id
    FROM facility
), links AS (
    SELECT a.facility_id AS here, b.facility_id AS there FROM marks a JOIN marks b USING (code)
    UNION SELECT a.facility_id, b.facility_id FROM marks a JOIN marks b USING (name, subcounty_id)
), reached (facility_id, other) AS (
    SELECT facility_id, facility_id FROM facility
    UNION SELECT facility_id, there FROM reached JOIN links ON here = other
)
SELECT facility_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
