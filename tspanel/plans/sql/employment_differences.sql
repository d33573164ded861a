-- First, second and twelve-month differences by row position.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM employment)
SELECT unique_id, ds, y, y - lag(y, 1) OVER w AS diff1,
       y - 2 * lag(y, 1) OVER w + lag(y, 2) OVER w AS diff2,
       y - lag(y, 12) OVER w AS sdiff12
FROM d WINDOW w AS (PARTITION BY unique_id ORDER BY ds)
