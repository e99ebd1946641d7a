-- The subcounty and county of each facility whose subcounty is known.
SELECT facility_id, subcounty_id, county_id FROM facility JOIN subcounty USING (subcounty_id)
