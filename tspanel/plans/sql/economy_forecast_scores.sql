-- Percentage MAPE, quantile score, RMSE and MASE per country and model.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, gdp, population, exports FROM economy),
pos AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS p FROM d),
nb AS (
    SELECT *,
        last_value(CASE WHEN gdp IS NOT NULL THEN p END IGNORE NULLS) OVER w1 AS gi, last_value(gdp IGNORE NULLS) OVER w1 AS gv,
        first_value(CASE WHEN gdp IS NOT NULL THEN p END IGNORE NULLS) OVER w2 AS gj, first_value(gdp IGNORE NULLS) OVER w2 AS gw,
        last_value(CASE WHEN population IS NOT NULL THEN p END IGNORE NULLS) OVER w1 AS pi, last_value(population IGNORE NULLS) OVER w1 AS pv,
        first_value(CASE WHEN population IS NOT NULL THEN p END IGNORE NULLS) OVER w2 AS pj, first_value(population IGNORE NULLS) OVER w2 AS pw
    FROM pos
    WINDOW w1 AS (PARTITION BY unique_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w2 AS (PARTITION BY unique_id ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
f AS (
    SELECT unique_id, ds, p,
        CASE WHEN gdp IS NOT NULL THEN gdp WHEN gi IS NOT NULL AND gj IS NOT NULL THEN gv + (gw - gv) * (p - gi) / (gj - gi) WHEN gi IS NOT NULL THEN gv END AS gdp,
        CASE WHEN population IS NOT NULL THEN population WHEN pi IS NOT NULL AND pj IS NOT NULL THEN pv + (pw - pv) * (p - pi) / (pj - pi) WHEN pi IS NOT NULL THEN pv END AS population
    FROM nb
),
g AS (SELECT unique_id, ds, gdp, population, gdp / nullif(population, 0) AS y FROM f),
s AS (SELECT unique_id, ds, y FROM g WHERE y IS NOT NULL),
tr AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS i FROM s WHERE ds <= 2007),
st AS (
    SELECT unique_id, count(*) AS n, max(ds) AS last_year, avg(y) AS mu,
           arg_max(y, i) AS y_n, arg_min(y, i) AS y_1, regr_slope(y, i) AS b, regr_intercept(y, i) AS a
    FROM tr GROUP BY unique_id
),
fc AS (
    SELECT s.unique_id, s.ds, st.mu AS mean, st.y_n AS naive,
           CASE WHEN st.n >= 2 THEN st.y_n + (s.ds - st.last_year) * (st.y_n - st.y_1) / (st.n - 1) END AS drift,
           CASE WHEN st.n >= 2 THEN st.a + st.b * (st.n + s.ds - st.last_year) END AS trend,
           s.y
    FROM s JOIN st USING (unique_id) WHERE s.ds >= 2008 AND s.ds - st.last_year BETWEEN 1 AND 10
),
sc AS (
    SELECT unique_id, avg(abs(y - ly)) AS s1 FROM (
        SELECT unique_id, y, lag(y) OVER (PARTITION BY unique_id ORDER BY i) AS ly FROM tr
    ) WHERE ly IS NOT NULL GROUP BY unique_id
),
pairs AS (UNPIVOT fc ON mean, naive, drift, trend INTO NAME model VALUE f),
ids AS (SELECT DISTINCT unique_id FROM fc),
grid AS (SELECT unique_id, model FROM ids, (VALUES ('mean'), ('naive'), ('drift'), ('trend')) m(model)),
e AS (
    SELECT p.unique_id, p.model,
           100 * avg(CASE WHEN y <> 0 THEN abs(y - f) / abs(y) END) AS mape_percent,
           2 * avg(greatest(0.5 * (y - f), -0.5 * (y - f))) AS quantile_score,
           sqrt(avg((y - f) * (y - f))) AS rmse,
           avg(abs(y - f)) / nullif(any_value(sc.s1), 0) AS mase,
           count(*) AS n_scored
    FROM pairs p LEFT JOIN sc USING (unique_id) GROUP BY p.unique_id, p.model
)
SELECT g.unique_id, g.model, e.mape_percent, e.quantile_score, e.rmse, e.mase, coalesce(e.n_scored, 0) AS n_scored
FROM grid g LEFT JOIN e USING (unique_id, model)
