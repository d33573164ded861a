-- A10 monthly cost by year and month of year.
WITH d AS (SELECT DISTINCT ON (atc2, concession, month, type) * FROM prescriptions),
m AS (SELECT month, sum(cost) AS total_cost FROM d WHERE atc2 = 'A10' GROUP BY month)
SELECT month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num,
       strftime(month, '%b') AS month_name, total_cost
FROM m
