-- Wide rows read back from CSV: the stored rows, empty readings as null.
SELECT zone_id, nullif(area, '') AS area, year, month, day, nullif(h1, '') AS h1, nullif(h2, '') AS h2, nullif(h3, '') AS h3, nullif(h4, '') AS h4, nullif(h5, '') AS h5, nullif(h6, '') AS h6, nullif(h7, '') AS h7, nullif(h8, '') AS h8, nullif(h9, '') AS h9, nullif(h10, '') AS h10, nullif(h11, '') AS h11, nullif(h12, '') AS h12, nullif(h13, '') AS h13, nullif(h14, '') AS h14, nullif(h15, '') AS h15, nullif(h16, '') AS h16, nullif(h17, '') AS h17, nullif(h18, '') AS h18, nullif(h19, '') AS h19, nullif(h20, '') AS h20, nullif(h21, '') AS h21, nullif(h22, '') AS h22, nullif(h23, '') AS h23, nullif(h24, '') AS h24 FROM load_history
