-- The central store's unexplained packs, and the receipts that facilities' figures imply.
-- uses: drug_figures, national_figures
WITH receipts AS (
    SELECT f.drug_id, f.month_start, f.stock::BIGINT + f.consumption - p.stock AS receipt
    FROM drug_figures f
    JOIN drug_figures p ON p.facility_id = f.facility_id AND p.drug_id = f.drug_id
        AND p.month_start = f.month_start - INTERVAL 1 MONTH
)
SELECT n.drug_id, n.month_start, n.issue_total,
    n.soh_total::BIGINT + n.issue_total - n.received_total - p.soh_total AS central_gap,
    count(receipt) AS facilities, coalesce(sum(receipt), 0)::BIGINT AS implied_receipts
FROM national_figures n
LEFT JOIN national_figures p ON p.drug_id = n.drug_id AND p.month_start = n.month_start - INTERVAL 1 MONTH
LEFT JOIN receipts r ON r.drug_id = n.drug_id AND r.month_start = n.month_start
GROUP BY ALL
