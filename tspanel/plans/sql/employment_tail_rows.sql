-- Five latest rows of every series.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM employment),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY unique_id ORDER BY ds DESC) AS INTEGER) AS from_end FROM d)
SELECT * FROM r WHERE from_end <= 5
