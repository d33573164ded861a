-- Peak per zone and month, 00:00 on the 1st also counting in the month before.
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
w AS (SELECT * FROM means WHERE ds >= TIMESTAMP '2004-04-04' AND ds < TIMESTAMP '2008-04-05'),
first_month AS (SELECT zone_id, date_trunc('month', min(ds)) AS fm FROM w GROUP BY zone_id),
b AS (
    SELECT zone_id, date_trunc('month', ds) AS month_start, load FROM w
    UNION ALL
    SELECT zone_id, date_trunc('month', ds) - INTERVAL 1 MONTH, load FROM w
    WHERE day(ds) = 1 AND hour(ds) = 0 AND minute(ds) = 0 AND second(ds) = 0
)
SELECT b.zone_id, CAST(b.month_start AS TIMESTAMP) AS month_start, max(load) AS peak
FROM b JOIN first_month f ON f.zone_id = b.zone_id AND b.month_start >= f.fm
GROUP BY ALL
