-- The patient facts that a load inserts.
-- uses: unstored_facts
SELECT facility_id, regimen_id, period_year, period_month, total, file_name
FROM unstored_facts
WHERE target = 'patient'
