-- Regular grid with gaps filled linearly by position within each zone.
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
bounds AS (SELECT zone_id, min(ds) AS lo, max(ds) AS hi FROM means GROUP BY zone_id),
grid AS (
    SELECT b.zone_id, g.ds, m.load
    FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS ds) g
    LEFT JOIN means m ON m.zone_id = b.zone_id AND m.ds = g.ds
),
pos AS (SELECT zone_id, ds, load, row_number() OVER (PARTITION BY zone_id ORDER BY ds) AS p FROM grid),
nb AS (
    SELECT *,
        last_value(CASE WHEN load IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ip,
        last_value(load IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS iv,
        first_value(CASE WHEN load IS NOT NULL THEN p END IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS jp,
        first_value(load IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS jv
    FROM pos
)
SELECT zone_id, ds,
       CASE WHEN load IS NOT NULL THEN load
            WHEN ip IS NOT NULL AND jp IS NOT NULL THEN iv + (jv - iv) * (p - ip) / (jp - ip)
            WHEN ip IS NOT NULL THEN iv END AS load,
       load IS NULL AS filled
FROM nb
