-- Months with a value numbered per series, and the 24 months after the last.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM employment WHERE y IS NOT NULL),
e AS (SELECT unique_id, max(ds) AS last_ds, count(*) AS n FROM d GROUP BY unique_id)
SELECT unique_id, ds, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS trend, y, false AS is_future FROM d
UNION ALL
SELECT unique_id, last_ds + to_months(CAST(k AS INTEGER)), n + k, NULL, true FROM e, range(1, 25) r(k)
