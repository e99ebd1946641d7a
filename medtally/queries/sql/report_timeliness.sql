-- The days from each month's end to its senders' first files.
-- uses: report_periods
SELECT month_start, sum(files)::BIGINT AS file_count, count(*) AS senders,
    median(delay)::DOUBLE AS median_delay, max(delay)::INT AS max_delay
FROM (
    SELECT month_start, count(*) AS files, min(modified_at::DATE - last_day(month_start)) AS delay
    FROM inbox_files
    JOIN report_periods USING (file_name)
    WHERE month_start IS NOT NULL
    GROUP BY month_start, lower(split_part(file_name, '-', 1))
)
GROUP BY month_start
