-- The national facts that a load inserts when months after the file's own belong to the year before.
-- uses: matched_records, report_periods, calendar_months
WITH dated AS (
    SELECT r.* REPLACE ((r.period_year - IF(block.month_start > own.month_start, 1, 0))::INT AS period_year)
    FROM matched_records r
    JOIN report_periods report USING (file_name)
    LEFT JOIN calendar_months own ON own.period_year = 2000 AND own.month_name = upper(report.period_month)
    LEFT JOIN calendar_months block ON block.period_year = 2000 AND block.month_name = upper(r.period_month)
    WHERE target = 'national_stock' AND reason IS NULL
)
SELECT drug_id, period_year, period_month, total AS issue_total, soh_total, supplier_total, received_total,
    file_name
FROM dated r
ANTI JOIN national_stock s
    ON s.drug_id = r.drug_id AND s.period_year = r.period_year AND upper(s.period_month) = upper(r.period_month)
QUALIFY row_number() OVER (PARTITION BY drug_id, period_year, period_month ORDER BY file_name, row_no, col_no) = 1
