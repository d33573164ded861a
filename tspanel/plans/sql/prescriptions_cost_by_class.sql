-- Monthly scripts and cost totals per drug class, repeated records once.
WITH d AS (SELECT DISTINCT ON (atc2, concession, month, type) * FROM prescriptions)
SELECT atc2, month, any_value(atc1) AS atc1, sum(scripts) AS total_scripts, sum(cost) AS total_cost, count(*) AS n_rows
FROM d GROUP BY atc2, month
