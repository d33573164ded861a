-- Years covered by class A10: count, first, last and list.
WITH y AS (SELECT DISTINCT CAST(year(month) AS INTEGER) AS year FROM prescriptions WHERE atc2 = 'A10')
SELECT count(*) AS n_years, min(year) AS min_year, max(year) AS max_year, list(year ORDER BY year) AS years FROM y
