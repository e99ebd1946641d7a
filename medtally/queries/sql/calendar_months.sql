-- The months that count as calendar months, by year and upper-case name.
SELECT year(day)::INT AS period_year, upper(strftime(day, '%b')) AS month_name, day::DATE AS month_start
FROM generate_series(DATE '2000-01-01', DATE '2099-12-01', INTERVAL 1 MONTH) AS days (day)
