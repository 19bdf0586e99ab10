"""End-to-end jobs over the raw tables.  Each public job takes
``(spark, data_dir)`` and returns a DataFrame."""
