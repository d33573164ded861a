-- Ten series with the lowest mean trips.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM tourism),
m AS (SELECT unique_id, avg(y) AS mean_trips FROM d GROUP BY unique_id HAVING count(y) > 0)
SELECT CAST(row_number() OVER (ORDER BY mean_trips, unique_id) AS INTEGER) AS rank, unique_id, mean_trips
FROM m ORDER BY mean_trips, unique_id LIMIT 10
