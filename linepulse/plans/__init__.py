"""The jobs. Each public job takes ``(spark, source_dir, ...)`` and returns a DataFrame;
``build_*`` functions hold the same logic over DataFrames so jobs can share it."""
