-- The texts of cells and years that are integers, with their values.
-- uses: cell_spellings, report_periods
WITH texts AS (
    SELECT text, trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT cell_text AS text FROM cell_spellings UNION SELECT year_text FROM report_periods)
)
SELECT text, try_cast(round(try_cast(bare AS DECIMAL(38, 20))) AS INT) AS value
FROM texts
WHERE regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND value IS NOT NULL
