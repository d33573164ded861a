-- The stored table load: the wide export as it is.
SELECT * FROM load_history
