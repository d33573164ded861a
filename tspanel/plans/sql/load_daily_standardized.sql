-- Daily energy z-scored per zone with the sample deviation.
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
means AS (
    SELECT zone_id, ds, avg(load) AS load FROM panel WHERE load IS NOT NULL GROUP BY zone_id, ds
),
daily AS (SELECT zone_id, CAST(ds AS DATE) AS date, sum(load) AS total_load FROM means GROUP BY ALL)
SELECT zone_id, date, total_load,
       (total_load - avg(total_load) OVER w) / nullif(stddev_samp(total_load) OVER w, 0) AS z
FROM daily WINDOW w AS (PARTITION BY zone_id)
