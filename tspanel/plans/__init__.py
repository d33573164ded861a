"""Jobs over the load, weather, economy, employment, prescriptions, tourism,
passenger and production tables.  Each job is a function of a SparkSession
and the folder holding the tables, returning a lazy DataFrame."""
