-- The keys that several entries hold.
-- uses: dimension_keys
SELECT * FROM dimension_keys WHERE entries > 1
