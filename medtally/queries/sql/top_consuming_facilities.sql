-- The ten greatest users of each drug in each year.
-- uses: drug_figures
WITH yearly AS (
    SELECT drug_id, year(month_start)::INT AS period_year, facility_id,
        sum(consumption)::BIGINT AS consumption
    FROM drug_figures
    WHERE consumption IS NOT NULL
    GROUP BY ALL
)
SELECT drug_id, period_year,
    (row_number() OVER (contest ORDER BY consumption DESC, facility_id))::INT AS rank_no,
    facility_id, facility_name, consumption,
    IF(sum(consumption) OVER contest > 0, consumption / sum(consumption) OVER contest, NULL) AS national_share
FROM yearly
LEFT JOIN facility USING (facility_id)
WINDOW contest AS (PARTITION BY drug_id, period_year)
QUALIFY rank_no <= 10
