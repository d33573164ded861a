-- Calendar parts and English labels for every hour that carries load.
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
t AS (SELECT DISTINCT ds FROM panel WHERE load IS NOT NULL)
SELECT ds, CAST(year(ds) AS INTEGER) AS year, CAST(quarter(ds) AS INTEGER) AS quarter,
       CAST(month(ds) AS INTEGER) AS month, 'Q' || quarter(ds) AS season,
       strftime(ds, '%b') AS month_abbr, strftime(ds, '%m/%d/%Y') AS us_date,
       strftime(ds, '%Y %b ~ %H:%M') AS label,
       strftime(ds, '%A, %B ') || CAST(day(ds) AS VARCHAR) AS long_date
FROM t
