-- The known sheets that each file lacks, with the sheet that was probably meant.
WITH present AS (
    SELECT file_name, sheet_name, count(*) AS size FROM sheet_rows GROUP BY ALL
), absent AS (
    SELECT file_name, unnest([
        'Ordering Points', 'Current patients by ART site', 'Facility Cons by ARV Medicine',
        'Facility SOH by ARV Medicine', 'Stock Status'
    ]) AS sheet_name
    FROM present
    EXCEPT SELECT file_name, sheet_name FROM present
)
SELECT a.file_name, a.sheet_name, min(p.sheet_name) AS near_name,
    coalesce(arg_min(p.size, p.sheet_name), 0) AS near_rows
FROM absent a
LEFT JOIN present p ON p.file_name = a.file_name AND lower(trim(p.sheet_name, ' ')) = lower(a.sheet_name)
GROUP BY ALL
