"""Read-only queries ``(spark, data_dir) -> DataFrame`` that apply operators to the input tables."""
