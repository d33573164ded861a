-- Autocorrelation of beer production since 2000 at lags 0 to 9.
WITH s AS (
    SELECT row_number() OVER (ORDER BY ds) AS t, beer AS y FROM production
    WHERE ds >= TIMESTAMP '2000-01-01' AND beer IS NOT NULL
),
m AS (SELECT avg(y) AS mu, count(*) AS n, sum((y - avg_y) * (y - avg_y)) AS den FROM s, (SELECT avg(y) AS avg_y FROM s) a),
lags AS (SELECT unnest(range(0, 49)) AS lag),
r AS (
    SELECT l.lag, m.n,
           CASE WHEN m.den = 0 THEN NULL
                WHEN l.lag = 0 THEN 1.0
                WHEN l.lag >= m.n THEN 0.0
                ELSE (SELECT sum((a.y - m.mu) * (b.y - m.mu)) FROM s a JOIN s b ON b.t = a.t - l.lag) / m.den END AS acf
    FROM lags l, m
)
SELECT CAST(lag AS INTEGER) AS lag, acf FROM r WHERE lag <= 9
