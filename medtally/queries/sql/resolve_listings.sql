-- Each facility listing's ids and outcome.
-- uses: listing_outcomes
SELECT file_name, row_no, mflcode, facility_id, county_id, subcounty_id, outcome, reason FROM listing_outcomes
