-- Each drug's least-squares line of log consumption on log patients.
-- uses: drug_figures, patient_trend
SELECT drug_id, count(*) AS observations,
    IF(count(*) >= 10 AND count(DISTINCT patients) > 1, regr_slope(ln(consumption), ln(patients)), NULL)
        AS slope,
    IF(count(*) >= 10 AND count(DISTINCT patients) > 1, regr_intercept(ln(consumption), ln(patients)), NULL)
        AS intercept
FROM drug_figures
JOIN patient_trend USING (facility_id, month_start)
WHERE consumption > 0 AND patients > 0
GROUP BY drug_id
