-- The clean series of consumption and stock.
-- uses: drug_figures
SELECT * FROM drug_figures
