-- Missing counts by year, Monday-based week (1 January in week 0) and weekday.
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
m AS (SELECT zone_id, CAST(ds AS DATE) AS date, count(*) AS n_missing FROM panel WHERE load IS NULL GROUP BY ALL)
SELECT zone_id, date, CAST(year(date) AS INTEGER) AS year,
       CAST(floor((dayofyear(date) - 1 + (isodow(make_date(year(date), 1, 1)) - 1)) / 7) AS INTEGER) AS week,
       CAST(isodow(date) AS INTEGER) AS weekday, n_missing
FROM m
