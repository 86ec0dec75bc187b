"""Ready-made jobs: each is a function ``(spark, data_dir) -> DataFrame`` over the
tables in ``data_dir`` (``<name>.parquet`` per table)."""
