-- The month blocks that come later in the year than their file's own month.
-- uses: national_records, report_periods, calendar_months
SELECT file_name, col_no, block.month_start AS stored_month,
    (block.month_start - INTERVAL 1 YEAR)::DATE AS likely_month, count(*) AS record_count
FROM national_records r
JOIN report_periods report USING (file_name)
JOIN calendar_months block
    ON block.period_year = year(report.month_start) AND block.month_name = upper(r.period_month)
WHERE block.month_start > report.month_start
GROUP BY ALL
