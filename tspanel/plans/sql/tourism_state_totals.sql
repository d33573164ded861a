-- Quarterly trips per state and purpose.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) *, string_split(unique_id, '-') AS parts FROM tourism)
SELECT CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS state,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts)] END AS purpose,
       ds, sum(y) AS trips, count(y) AS n_series
FROM d GROUP BY ALL
