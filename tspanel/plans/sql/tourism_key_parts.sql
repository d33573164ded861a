-- Region, state and purpose of every composite key.
WITH k AS (SELECT DISTINCT unique_id, string_split(unique_id, '-') AS parts FROM tourism)
SELECT unique_id,
       CASE WHEN len(parts) >= 3 THEN array_to_string(parts[1:len(parts) - 2], '-') END AS region,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS state,
       CASE WHEN len(parts) >= 3 THEN parts[len(parts)] END AS purpose
FROM k
