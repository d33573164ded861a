-- True nulls per column of the raw wide table.
UNPIVOT (
    SELECT count_if(zone_id IS NULL) AS zone_id, count_if(area IS NULL) AS area, count_if(year IS NULL) AS year, count_if(month IS NULL) AS month, count_if(day IS NULL) AS day, count_if(h1 IS NULL) AS h1, count_if(h2 IS NULL) AS h2, count_if(h3 IS NULL) AS h3, count_if(h4 IS NULL) AS h4, count_if(h5 IS NULL) AS h5, count_if(h6 IS NULL) AS h6, count_if(h7 IS NULL) AS h7, count_if(h8 IS NULL) AS h8, count_if(h9 IS NULL) AS h9, count_if(h10 IS NULL) AS h10, count_if(h11 IS NULL) AS h11, count_if(h12 IS NULL) AS h12, count_if(h13 IS NULL) AS h13, count_if(h14 IS NULL) AS h14, count_if(h15 IS NULL) AS h15, count_if(h16 IS NULL) AS h16, count_if(h17 IS NULL) AS h17, count_if(h18 IS NULL) AS h18, count_if(h19 IS NULL) AS h19, count_if(h20 IS NULL) AS h20, count_if(h21 IS NULL) AS h21, count_if(h22 IS NULL) AS h22, count_if(h23 IS NULL) AS h23, count_if(h24 IS NULL) AS h24
    FROM load_history
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
