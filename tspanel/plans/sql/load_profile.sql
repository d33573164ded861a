-- Count, nulls, mean, sample std, min, nearest-rank quartiles and max of zone_id and load.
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
v AS (
    SELECT 'zone_id' AS column_name, CAST(zone_id AS DOUBLE) AS x FROM panel
    UNION ALL SELECT 'load', load FROM panel
),
ranked AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS pos,
           count(x) OVER (PARTITION BY column_name) AS n
    FROM v WHERE x IS NOT NULL
),
q AS (
    SELECT column_name,
           max(CASE WHEN pos = floor(0.25 * (n - 1) + 0.5) THEN x END) AS q25,
           max(CASE WHEN pos = floor(0.5 * (n - 1) + 0.5) THEN x END) AS q50,
           max(CASE WHEN pos = floor(0.75 * (n - 1) + 0.5) THEN x END) AS q75
    FROM ranked GROUP BY column_name
),
s AS (
    SELECT column_name, CAST(count(x) AS DOUBLE) AS "count", CAST(count_if(x IS NULL) AS DOUBLE) AS null_count,
           avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min", max(x) AS "max"
    FROM v GROUP BY column_name
)
UNPIVOT (
    SELECT s.column_name, "count", null_count, mean, std, "min", q25 AS "25%", q50 AS "50%", q75 AS "75%", "max"
    FROM s LEFT JOIN q USING (column_name)
) ON "count", null_count, mean, std, "min", "25%", "50%", "75%", "max" INTO NAME statistic VALUE value
