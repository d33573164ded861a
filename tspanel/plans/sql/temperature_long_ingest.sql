-- Long hourly temperatures, one row per station, hour and present reading.
WITH t0 AS (SELECT DISTINCT ON (station_id, year, month, day) * FROM temperature_history),
t1 AS (
    SELECT station_id, area, CAST(try(make_date(year, month, day)) AS TIMESTAMP) + to_hours(k - 1) AS ds,
           [h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24][k] AS temp_f
    FROM t0, range(1, 25) r(k)
)
SELECT station_id, area, ds, CAST(temp_f AS INTEGER) AS temp_f FROM t1 WHERE ds IS NOT NULL AND temp_f IS NOT NULL
