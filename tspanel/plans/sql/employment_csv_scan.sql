-- Employment read back from CSV with the date column parsed.
SELECT unique_id, ds, y FROM employment
