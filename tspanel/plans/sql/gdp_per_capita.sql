-- GDP and population filled linearly by row position, then GDP per capita.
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
g AS (SELECT unique_id, ds, gdp, population, gdp / nullif(population, 0) AS y FROM f)
SELECT * FROM g
