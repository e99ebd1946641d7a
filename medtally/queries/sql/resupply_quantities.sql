-- The packs that bring each latest stock up to three months of the demand of its last six stocked months.
-- uses: drug_figures
WITH latest AS (
    SELECT facility_id, drug_id, month_start, stock FROM drug_figures
    WHERE stock IS NOT NULL
    QUALIFY month_start = max(month_start) OVER (PARTITION BY facility_id, drug_id)
), stocked AS (
    SELECT * FROM drug_figures
    WHERE stock > 0 AND consumption >= 0
    QUALIFY row_number() OVER (PARTITION BY facility_id, drug_id ORDER BY month_start DESC) <= 6
)
SELECT l.*, avg(f.consumption) AS demand,
    IF(
        count(f.consumption) > 0,
        greatest(ceil(3 * sum(f.consumption) / count(f.consumption)) - greatest(l.stock, 0), 0),
        NULL
    )::BIGINT AS order_packs
FROM latest l
LEFT JOIN stocked f ON f.facility_id = l.facility_id AND f.drug_id = l.drug_id
GROUP BY l.facility_id, l.drug_id, l.month_start, l.stock
