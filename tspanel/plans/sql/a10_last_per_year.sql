-- Last month with A10 data in each year and its total cost.
WITH d AS (SELECT DISTINCT ON (atc2, concession, month, type) * FROM prescriptions),
m AS (SELECT month, sum(cost) AS total_cost FROM d WHERE atc2 = 'A10' GROUP BY month),
l AS (SELECT year(month) AS y, max(month) AS last FROM m GROUP BY year(month))
SELECT CAST(l.y AS INTEGER) AS year, CAST(month(l.last) AS INTEGER) AS last_month_num, m.total_cost
FROM l JOIN m ON m.month = l.last
