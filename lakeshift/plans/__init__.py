"""End-to-end jobs. Each takes ``(spark, table_dir)``: the folder holding the
source tables as ``{name}.parquet``, plus keyword parameters with defaults."""
