-- Weekly economy-class passengers per route in thousands.
SELECT DISTINCT airports AS unique_id, ds, y / 1000 AS y FROM passengers WHERE class = 'Economy'
