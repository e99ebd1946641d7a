-- The consumption facts that a load of the old form inserts.
-- uses: data_rows, drug_columns, sheet_cells, integer_texts, dimension_keys, stored_facts
WITH accepted AS (
    SELECT f.lowest_id AS facility_id, d.lowest_id AS drug_id, y.value AS period_year, period_month,
        t.value AS total, file_name, row_no, col_no
    FROM data_rows
    JOIN drug_columns USING (file_name, sheet_name)
    JOIN sheet_cells USING (file_name, sheet_name, row_no, col_no)
    JOIN integer_texts y ON y.text = year_text
    JOIN integer_texts t ON t.text = cell_text
    JOIN dimension_keys f ON f.dimension = 'facility' AND f.entries = 1 AND f.match_key = upper(key_1)
    JOIN dimension_keys d ON d.dimension = 'drug' AND d.entries = 1
        AND d.match_key = upper(drug_name) AND d.pack_key = upper(pack_size)
    WHERE sheet_name = 'Dispensed Old Form' AND col_no <= last_col AND length(key_1) <= 20
        AND length(drug_name) <= 255 AND length(pack_size) <= 20 AND length(period_month) <= 3
)
SELECT r.* EXCLUDE (row_no, col_no)
FROM accepted r
ANTI JOIN stored_facts s
    ON s.target = 'consumption' AND s.facility_id = r.facility_id AND s.item_id = r.drug_id
    AND s.period_year = r.period_year AND s.month_name = upper(r.period_month)
QUALIFY row_number() OVER (
    PARTITION BY r.facility_id, r.drug_id, r.period_year, r.period_month ORDER BY file_name, row_no, col_no
) = 1
