-- Mean trips and count of values per series.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM tourism)
SELECT unique_id, avg(y) AS mean_trips, count(y) AS n FROM d GROUP BY unique_id
