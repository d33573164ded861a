-- Stored rows of every input table.
SELECT 'load_history' AS table_name, count(*) AS row_count FROM load_history
UNION ALL SELECT 'temperature_history', count(*) FROM temperature_history
UNION ALL SELECT 'economy', count(*) FROM economy
UNION ALL SELECT 'employment', count(*) FROM employment
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'tourism', count(*) FROM tourism
UNION ALL SELECT 'passengers', count(*) FROM passengers
UNION ALL SELECT 'production', count(*) FROM production
