-- The overlaps of each county's needs and surpluses of a drug in a month, both laid end to end, highest first.
-- uses: drug_figures, facility_areas
WITH used AS (
    SELECT s.facility_id, s.drug_id, s.month_start, s.stock, u.consumption
    FROM drug_figures s
    JOIN drug_figures u ON u.facility_id = s.facility_id AND u.drug_id = s.drug_id AND u.month_start <= s.month_start
    WHERE s.stock IS NOT NULL AND u.consumption > 0
    QUALIFY row_number() OVER (PARTITION BY s.facility_id, s.drug_id, s.month_start ORDER BY u.month_start DESC) <= 3
), targets AS (
    SELECT county_id, drug_id, month_start, facility_id, stock, ceil(3 * sum(consumption) / count(*))::BIGINT AS target
    FROM used JOIN facility_areas USING (facility_id)
    GROUP BY ALL
), laid AS (
    SELECT *, sum(amount) OVER (
        PARTITION BY county_id, drug_id, month_start, stock > 0 ORDER BY amount DESC, facility_id
    ) AS stop
    FROM (SELECT *, IF(stock > 0, stock - target, target) AS amount FROM targets)
    WHERE amount > 0
)
SELECT county_id, drug_id, month_start, d.facility_id AS from_facility_id, r.facility_id AS to_facility_id,
    (least(d.stop, r.stop) - greatest(d.stop - d.amount, r.stop - r.amount))::BIGINT AS packs
FROM laid d JOIN laid r USING (county_id, drug_id, month_start)
WHERE d.stock > 0 AND r.stock <= 0 AND packs > 0
