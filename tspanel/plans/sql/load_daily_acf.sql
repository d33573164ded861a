-- Autocorrelation at lags 0 to 14 of complete-day energy per zone.
WITH base AS (
    SELECT zone_id, try(make_date(year, month, day)) AS d, [h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24] AS hs FROM load_history
),
panel AS (
    SELECT zone_id, CAST(d AS TIMESTAMP) + to_hours(k - 1) AS ds,
           CASE WHEN regexp_matches(replace(hs[k], ',', ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(replace(hs[k], ',', '') AS DOUBLE) END AS load
    FROM base, range(1, 25) r(k) WHERE d IS NOT NULL
),
means AS (SELECT zone_id, ds, avg(load) AS load FROM panel WHERE load IS NOT NULL GROUP BY zone_id, ds),
daily AS (
    SELECT zone_id, CAST(ds AS DATE) AS date, sum(load) AS y FROM means GROUP BY ALL HAVING count(*) = 24
),
s AS (
    SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY date) AS t,
           y - avg(y) OVER (PARTITION BY zone_id) AS c,
           count(*) OVER (PARTITION BY zone_id) AS n,
           min(y) OVER (PARTITION BY zone_id) = max(y) OVER (PARTITION BY zone_id) AS flat
    FROM daily
),
den AS (SELECT zone_id, sum(c * c) AS ss, any_value(n) AS n, bool_or(flat) AS flat FROM s GROUP BY zone_id),
lags AS (SELECT CAST(unnest(range(0, 15)) AS INTEGER) AS lag),
num AS (
    SELECT a.zone_id, l.lag, sum(a.c * b.c) AS p
    FROM s a JOIN lags l ON true JOIN s b ON b.zone_id = a.zone_id AND b.t = a.t - l.lag
    GROUP BY a.zone_id, l.lag
)
SELECT d.zone_id, l.lag,
       CASE WHEN d.flat OR d.ss = 0 THEN NULL WHEN l.lag = 0 THEN 1.0 WHEN l.lag >= d.n THEN 0.0
            ELSE coalesce(num.p, 0) / d.ss END AS acf
FROM den d JOIN lags l ON true LEFT JOIN num ON num.zone_id = d.zone_id AND num.lag = l.lag
