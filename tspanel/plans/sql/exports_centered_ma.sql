-- Centred five-year moving average of exports by row position.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, exports FROM economy)
SELECT unique_id, ds, exports,
       CASE WHEN count(*) OVER w = 5 AND count(exports) OVER w = 5 THEN avg(exports) OVER w END AS ma5
FROM d WINDOW w AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
