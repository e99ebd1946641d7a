-- The facilities that a load registers, without the ids that it gives them.
-- uses: listing_outcomes
SELECT mflcode, facility_name, subcounty_id, file_name, row_no
FROM listing_outcomes
WHERE outcome = 'inserted'
