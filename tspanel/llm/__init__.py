"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame; the
functions taking ``(spark, data_dir)`` apply one operator to a whole table."""
