"""Jobs and reports, each a function of ``(spark, data_dir)`` over the landed tables."""
