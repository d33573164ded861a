-- Pearson correlation of GDP and exports share per country.
WITH d AS (SELECT DISTINCT ON (unique_id, ds) unique_id, ds, gdp, exports FROM economy)
SELECT unique_id, count(*) AS n_years,
       CASE WHEN count(*) >= 2 AND stddev_samp(gdp) > 0 AND stddev_samp(exports) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(gdp, exports) / (stddev_samp(gdp) * stddev_samp(exports)))) END AS r
FROM d WHERE gdp IS NOT NULL AND exports IS NOT NULL GROUP BY unique_id
