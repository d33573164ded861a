-- Additive 2 x 12 moving-average decomposition per series.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM employment WHERE y IS NOT NULL),
t AS (
    SELECT unique_id, ds, y,
           CASE WHEN count(*) OVER w13 = 13
                THEN (sum(y) OVER w11 + 0.5 * (lag(y, 6) OVER w + lead(y, 6) OVER w)) / 12 END AS trend
    FROM d
    WINDOW w AS (PARTITION BY unique_id ORDER BY ds),
           w13 AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING),
           w11 AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
),
idx AS (SELECT unique_id, month(ds) AS m, avg(y - trend) AS ix FROM t GROUP BY unique_id, month(ds)),
adj AS (SELECT unique_id, m, ix - avg(ix) OVER (PARTITION BY unique_id) AS seasonal FROM idx)
SELECT t.unique_id, t.ds, t.y, t.trend, a.seasonal, t.y - t.trend - a.seasonal AS remainder
FROM t LEFT JOIN adj a ON a.unique_id = t.unique_id AND a.m = month(t.ds)
