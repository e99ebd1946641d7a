-- Each drug's name and pack size.
SELECT drug_id,
    CASE WHEN abbreviation = ''
        THEN concat_ws(' ', generic_name, concat_ws(' ', strength, formulation_name))
        ELSE concat_ws(' (', generic_name, abbreviation) || ') ' || concat_ws(' ', strength, formulation_name)
    END AS drug_name,
    packsize AS pack_size
FROM drug
JOIN drug_generic USING (generic_id)
JOIN drug_formulation USING (formulation_id)
