-- Nulls per column of the national-accounts table.
UNPIVOT (
    SELECT count_if(unique_id IS NULL) AS unique_id, count_if(ds IS NULL) AS ds, count_if(gdp IS NULL) AS gdp,
           count_if(population IS NULL) AS population, count_if(exports IS NULL) AS exports
    FROM economy
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
