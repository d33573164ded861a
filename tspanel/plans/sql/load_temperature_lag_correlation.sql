-- Pearson correlation of daily area load with the previous day's mean temperature.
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
za AS (SELECT DISTINCT zone_id, ds, upper(trim(area)) AS area FROM panel),
ah AS (SELECT za.area, zh.ds, sum(zh.load) AS total_load FROM zh JOIN za USING (zone_id, ds) GROUP BY ALL),
ad AS (SELECT area, CAST(ds AS DATE) AS date, avg(total_load) AS load FROM ah GROUP BY ALL),
t0 AS (
    SELECT DISTINCT ON (station_id, year, month, day) *
    FROM temperature_history
),
t1 AS (
    SELECT upper(trim(area)) AS area, try(make_date(year, month, day)) AS date, [h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24][k] AS temp
    FROM t0, range(1, 25) r(k)
),
td AS (SELECT area, date, avg(CAST(temp AS DOUBLE)) AS temp FROM t1 WHERE date IS NOT NULL AND temp IS NOT NULL GROUP BY ALL),
areas AS (
    SELECT DISTINCT upper(trim(area)) AS area FROM load_history
    INTERSECT SELECT DISTINCT upper(trim(area)) FROM temperature_history
),
j AS (
    SELECT areas.area, p.load, p.temp
    FROM areas LEFT JOIN (SELECT ad.area, ad.load, td.temp FROM ad JOIN td ON td.area = ad.area AND td.date = ad.date - 1) p USING (area)
)
SELECT area, count(temp) AS n_days,
       CASE WHEN count(temp) >= 2 AND stddev_samp(load) > 0 AND stddev_samp(temp) > 0
            THEN covar_samp(load, temp) / (stddev_samp(load) * stddev_samp(temp)) END AS r
FROM j GROUP BY area
