-- Least-squares trend on position per series, extended 24 months.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM employment WHERE y IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS i FROM d),
st AS (
    SELECT unique_id, count(*) AS n, max(ds) AS last_ds,
           CASE WHEN count(*) >= 2 THEN regr_slope(y, i) END AS slope,
           CASE WHEN count(*) >= 2 THEN regr_intercept(y, i) END AS intercept
    FROM p GROUP BY unique_id
)
SELECT unique_id, last_ds + to_months(CAST(k AS INTEGER)) AS ds, CAST(k AS INTEGER) AS step,
       intercept + slope * (n + k) AS trend, slope, intercept
FROM st, range(0, 25) r(k)
