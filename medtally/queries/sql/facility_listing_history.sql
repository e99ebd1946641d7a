-- The versions of each code's name and county.
-- uses: facility_records, report_periods
WITH monthly AS (
    SELECT mflcode, month_start, facility_name, county_name
    FROM facility_records
    JOIN report_periods USING (file_name)
    WHERE mflcode <> '' AND month_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mflcode, month_start ORDER BY file_name, row_no) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY mflcode ORDER BY month_start)
        - row_number() OVER (PARTITION BY mflcode, facility_name, county_name ORDER BY month_start) AS run
    FROM monthly
)
SELECT mflcode, min(month_start) AS valid_from,
    lead(min(month_start)) OVER (PARTITION BY mflcode ORDER BY min(month_start)) AS valid_to,
    facility_name, county_name, count(*) AS months_listed
FROM runs
GROUP BY mflcode, facility_name, county_name, run
