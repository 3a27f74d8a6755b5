"""Queries over a directory of hospital records. Each takes ``(spark, data_dir)``."""
