"""Named jobs over the bank tables. Each job function takes ``(spark, tables_dir)``, where
``tables_dir`` holds the tables as ``<name>.parquet``, and returns a DataFrame."""
