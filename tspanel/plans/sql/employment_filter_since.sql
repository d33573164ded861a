-- Retail Trade series from 2000 on, repeated rows once.
SELECT DISTINCT ON (unique_id, ds) unique_id, ds, y FROM employment
WHERE starts_with(unique_id, 'Retail Trade: ') AND ds >= TIMESTAMP '2000-01-01'
