-- Each stock figure in months of recent consumption.
-- uses: drug_figures
SELECT s.facility_id, s.drug_id, s.month_start, s.stock, avg(c.consumption) AS avg_consumption,
    IF(avg(c.consumption) > 0, s.stock / avg(c.consumption), NULL) AS months_of_stock
FROM drug_figures s
JOIN drug_figures c ON c.facility_id = s.facility_id AND c.drug_id = s.drug_id
    AND date_diff('month', c.month_start, s.month_start) BETWEEN 0 AND 2
WHERE s.stock IS NOT NULL
GROUP BY s.facility_id, s.drug_id, s.month_start, s.stock
