-- How often each text that is no integer stands in a measure cell of the facility cross-tabs.
-- uses: typed_records
SELECT total_text AS bad_text, count(*) AS record_count
FROM typed_records
WHERE target <> 'national_stock' AND total_text IS NOT NULL AND total IS NULL
GROUP BY ALL
