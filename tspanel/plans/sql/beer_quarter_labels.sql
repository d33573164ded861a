-- Beer production since 2000 with its quarter label.
SELECT ds, beer AS y, 'Q' || quarter(ds) AS season FROM production WHERE ds >= TIMESTAMP '2000-01-01'
