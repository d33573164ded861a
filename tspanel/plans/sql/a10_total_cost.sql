-- Monthly total cost of class A10.
WITH d AS (SELECT DISTINCT ON (atc2, concession, month, type) * FROM prescriptions)
SELECT month, sum(cost) AS total_cost FROM d WHERE atc2 = 'A10' GROUP BY month
