-- Percentage MAPE, pinball losses, quantile score and MASE per zone and model.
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
series AS (
    SELECT zone_id AS sid, ds, avg(load) AS y FROM panel WHERE load IS NOT NULL
    AND ds >= TIMESTAMP '2004-04-04' AND ds < TIMESTAMP '2008-04-05' GROUP BY zone_id, ds
),
train AS (
    SELECT sid, ds, y, row_number() OVER (PARTITION BY sid ORDER BY ds DESC) AS rn,
           count(*) OVER (PARTITION BY sid) AS n, max(ds) OVER (PARTITION BY sid) AS t_last
    FROM series WHERE ds < TIMESTAMP '2008-01-01'
),
state AS (SELECT DISTINCT sid, n, t_last FROM train),
test AS (
    SELECT s.sid, s.ds, s.y, st.n, datediff('hour', st.t_last, s.ds) AS k
    FROM series s JOIN state st USING (sid)
    WHERE s.ds >= TIMESTAMP '2008-01-01' AND datediff('hour', st.t_last, s.ds) BETWEEN 1 AND 2280
),
fc AS (
    SELECT t.sid, t.ds, a.y AS naive,
           CASE WHEN t.n >= 24 THEN b.y END AS "24hour_naive",
           CASE WHEN t.n >= 168 THEN c.y END AS week_naive,
           CASE WHEN t.n >= 8070 THEN d.y END AS year_naive,
           t.y
    FROM test t
    LEFT JOIN train a ON a.sid = t.sid AND a.rn = 1
    LEFT JOIN train b ON b.sid = t.sid AND b.rn = 24 - ((t.k - 1) % 24)
    LEFT JOIN train c ON c.sid = t.sid AND c.rn = 168 - ((t.k - 1) % 168)
    LEFT JOIN train d ON d.sid = t.sid AND d.rn = 8070 - ((t.k - 1) % 8070)
),
pairs AS (
    UNPIVOT fc ON naive, "24hour_naive", week_naive, year_naive INTO NAME model VALUE f
),
scale AS (
    SELECT sid, avg(abs(y - lag_y)) AS s24 FROM (
        SELECT sid, y, lag(y, 24) OVER (PARTITION BY sid ORDER BY ds) AS lag_y FROM series WHERE ds < TIMESTAMP '2008-01-01'
    ) WHERE lag_y IS NOT NULL GROUP BY sid
),
models AS (SELECT DISTINCT sid FROM fc),
grid AS (SELECT sid, model FROM models, (VALUES ('naive'), ('24hour_naive'), ('week_naive'), ('year_naive')) m(model)),
ext AS (
    SELECT p.sid, p.model,
           100 * avg(CASE WHEN y <> 0 THEN abs(y - f) / abs(y) END) AS mape_percent,
           avg(greatest(0.9 * (y - f), -0.1 * (y - f))) AS pinball_90,
           2 * avg(greatest(0.5 * (y - f), -0.5 * (y - f))) AS quantile_score_50,
           (avg(greatest(0.1 * (y - f), -0.9 * (y - f))) + avg(greatest(0.5 * (y - f), -0.5 * (y - f)))
            + avg(greatest(0.9 * (y - f), -0.1 * (y - f)))) / 3 AS mqloss,
           avg(abs(y - f)) / nullif(any_value(sc.s24), 0) AS mase
    FROM pairs p LEFT JOIN scale sc USING (sid) GROUP BY p.sid, p.model
)
SELECT g.sid AS zone_id, g.model, e.mape_percent, e.pinball_90, e.quantile_score_50, e.mqloss, e.mase
FROM grid g LEFT JOIN ext e USING (sid, model)
