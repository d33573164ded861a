-- Total hourly load per normalised area across its zones.
WITH base AS (
    SELECT zone_id, area, try(make_date(year, month, day)) AS d, [h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24] AS hs
    FROM load_history
),
panel AS (
    SELECT zone_id, area, CAST(d AS TIMESTAMP) + to_hours(k - 1) AS ds, hs[k] AS raw,
           CASE WHEN regexp_matches(replace(hs[k], ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(replace(hs[k], ',', '') AS DOUBLE) END AS load
    FROM base, range(1, 25) r(k)
    WHERE d IS NOT NULL
),
zh AS (SELECT zone_id, ds, avg(load) AS load FROM panel GROUP BY zone_id, ds HAVING avg(load) IS NOT NULL),
za AS (SELECT DISTINCT zone_id, ds, upper(trim(area)) AS area FROM panel)
SELECT za.area, zh.ds, sum(zh.load) AS total_load, count(*) AS n_zones
FROM zh JOIN za USING (zone_id, ds) GROUP BY ALL
