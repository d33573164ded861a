-- National accounts read back from CSV with inferred types.
SELECT unique_id, ds, gdp, population, exports FROM economy
